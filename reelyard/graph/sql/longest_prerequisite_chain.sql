WITH RECURSIVE chains(episode_id, chain_length, next_id) AS (
    SELECT episode_id, 0, NULL::BIGINT FROM episodes
    UNION
    SELECT src, chain_length + 1, dst FROM chains JOIN links ON dst = episode_id AND dst < src
)
SELECT *, chain_length = max(chain_length) OVER () AS is_longest
FROM chains
QUALIFY row_number() OVER (PARTITION BY episode_id ORDER BY chain_length DESC, next_id) = 1
