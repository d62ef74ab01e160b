-- Common table expressions that the graph's definitions build on. INT(x) and FLOAT(x) stand for number parsing.
episodes AS (
    SELECT INT(number_overall) AS episode_id, title, FLOAT(viewers) AS viewers, date_aired, INT(air_timestamp) AS ts,
           INT(number_in_season) AS number, INT(season) AS season, INT(rating) AS ranking,
           count(*) OVER (PARTITION BY episode_id) AS source_rows
    FROM episode_rows WHERE episode_id IS NOT NULL
    QUALIFY row_no = min(row_no) OVER (PARTITION BY episode_id)
),
placed AS (SELECT *, row_number() OVER (ORDER BY episode_id) AS nth FROM episodes),
seasons AS (
    SELECT season, count(*) AS episode_count, min(episode_id) AS first_episode_id, max(episode_id) AS last_episode_id,
           lead(season) OVER (ORDER BY season) AS next_season
    FROM episodes WHERE season IS NOT NULL GROUP BY season
),
credits AS (
    SELECT DISTINCT * FROM (
        SELECT INT(number_overall) AS episode_id, 'director' AS credit, director AS person FROM episode_rows
        UNION ALL
        SELECT INT(number_overall), 'writer', unnest(string_split(writers, ',')) FROM episode_rows
    )
    WHERE episode_id IS NOT NULL AND person IS NOT NULL
),
appearances AS (
    SELECT * FROM (SELECT row_no, INT(episode_id) AS episode_id, character_name, actor FROM character_rows)
    WHERE character_name IS NOT NULL AND episode_id IN (SELECT episode_id FROM episodes)
    QUALIFY row_no = min(row_no) OVER (PARTITION BY character_name, episode_id)
),
characters AS (
    SELECT character_name, arg_max_null(actor, row_no) AS actor, max(row_no) AS actor_row_no, count(*) AS appearances
    FROM appearances GROUP BY character_name
),
topics AS (
    SELECT topic_id, arg_min_null(topic, row_no) AS label
    FROM (SELECT row_no, INT(topic_id) AS topic_id, topic FROM topic_rows)
    WHERE topic_id IS NOT NULL GROUP BY topic_id
),
topic_links AS (
    SELECT episode_id, topic_id, score, count(*) AS source_rows
    FROM (SELECT INT(episode_id) AS episode_id, INT(topic_id) AS topic_id, FLOAT(score) AS score FROM topic_rows)
    WHERE topic_id IS NOT NULL AND score IS NOT NULL AND episode_id IN (SELECT episode_id FROM episodes)
    GROUP BY ALL
),
happened_in AS (
    SELECT DISTINCT reference_text, episode_id
    FROM reference_rows JOIN episodes ON episode_id = INT(referenced_episode_id) WHERE reference_text IS NOT NULL
),
mentions AS (
    SELECT DISTINCT reference_text, episode_id
    FROM reference_rows JOIN episodes ON episode_id = INT(referencing_episode_id) WHERE reference_text IS NOT NULL
),
links AS MATERIALIZED (
    SELECT m.episode_id AS src, h.episode_id AS dst, count(*) AS reference_count, min(reference_text) AS first_text
    FROM mentions m JOIN happened_in h USING (reference_text) GROUP BY ALL
),
distances(src, dst, hops) USING KEY (src, dst) AS (
    SELECT src, dst, 1 FROM links
    UNION ALL
    SELECT DISTINCT d.src, l.dst, d.hops + 1
    FROM distances d JOIN links l ON l.src = d.dst
    WHERE NOT EXISTS (SELECT 1 FROM recurring.distances known WHERE known.src = d.src AND known.dst = l.dst)
),
user_records AS (
    SELECT * REPLACE (
        INT(user_id) AS user_id, INT(age) AS age, INT(personagem_fav) AS personagem_fav, INT(ep_fav) AS ep_fav,
        INT(topico_fav) AS topico_fav
    )
    FROM user_rows
),
users AS (
    SELECT * FROM user_records WHERE user_id IS NOT NULL QUALIFY row_no = min(row_no) OVER (PARTITION BY user_id)
),
friendships AS (
    SELECT src, dst, min(row_no) AS edge
    FROM (SELECT row_no, INT(id1) AS src, INT(id2) AS dst FROM friendship_rows)
    WHERE src IN (SELECT user_id FROM users) AND dst IN (SELECT user_id FROM users)
    GROUP BY ALL
),
walked(user_id, hops, reached_id, used) AS (
    SELECT src, 1, dst, [edge] FROM friendships
    UNION ALL
    SELECT user_id, hops + 1, dst, list_append(used, edge)
    FROM walked JOIN friendships ON src = reached_id WHERE hops < 4 AND NOT list_contains(used, edge)
),
-- Every trail of up to four friendships, with the favourites at its end.
trail_ends AS (
    SELECT w.user_id, hops, reached_id, topico_fav AS topic_id, ep_fav AS episode_id
    FROM walked w JOIN users u ON u.user_id = reached_id
),
recommended AS (
    SELECT user_id,
           (row_number() OVER (PARTITION BY user_id ORDER BY viewers + ranking // 10 DESC NULLS FIRST, episode_id))::INT
               AS place,
           topic_id, topic_trails, episode_id, title, viewers + ranking // 10 AS score
    FROM (
        SELECT user_id, topic_id, count(*) AS topic_trails
        FROM trail_ends WHERE hops <= 3 AND topic_id IS NOT NULL GROUP BY user_id, topic_id
        QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY topic_trails DESC, topic_id) = 1
    )
    JOIN (SELECT DISTINCT user_id, episode_id FROM trail_ends WHERE hops <= 3) USING (user_id)
    JOIN (SELECT DISTINCT episode_id, topic_id FROM topic_links) USING (episode_id, topic_id)
    JOIN episodes USING (episode_id)
    QUALIFY place <= 5
),
friend_topics AS (
    SELECT src AS user_id, (sum(count(*)) OVER (PARTITION BY src))::BIGINT AS friend_count, topico_fav AS topic_id,
           count(topico_fav) AS times
    FROM friendships JOIN users ON users.user_id = dst GROUP BY src, topico_fav
    QUALIFY row_number() OVER (PARTITION BY src ORDER BY times DESC, topico_fav) = 1
),
first_links AS (
    SELECT (row_number() OVER (PARTITION BY topic_id ORDER BY episode_id))::INT AS place, topic_id, episode_id, title
    FROM topic_links JOIN episodes USING (episode_id) QUALIFY place <= 5
),
topic_rarity AS (
    SELECT topic_id, label, count(*) AS times, 1 - count(*) / (SELECT count(*) FROM episodes) AS weight
    FROM topic_links JOIN topics USING (topic_id) GROUP BY topic_id, label
),
topic_matches AS (
    SELECT a.episode_id, b.episode_id AS other_id, title AS other_title, r.*
    FROM topic_links a
    JOIN topic_links b ON a.topic_id = b.topic_id AND (a.episode_id, a.score) <> (b.episode_id, b.score)
    JOIN topic_rarity r ON r.topic_id = a.topic_id
    JOIN episodes e ON e.episode_id = b.episode_id
)
