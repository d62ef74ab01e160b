SELECT *, (row_number() OVER (PARTITION BY user_id, hops ORDER BY score DESC NULLS FIRST, episode_id))::INT AS place
FROM (
    SELECT user_id, hops, episode_id, count(*) AS trails, viewers + ranking // 10 AS score
    FROM trail_ends LEFT JOIN episodes USING (episode_id)
    WHERE hops <= 2 AND episode_id IS NOT NULL
    GROUP BY ALL
)
