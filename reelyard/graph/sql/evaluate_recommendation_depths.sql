WITH depths(depth) AS (VALUES (1), (2), (3)),
others AS (SELECT * FROM depths JOIN trail_ends ON hops <= depth WHERE reached_id <> user_id),
lists AS (
    SELECT depth, user_id, episode_id, row_number() OVER (
        PARTITION BY depth, user_id ORDER BY viewers + ranking // 10 DESC NULLS FIRST, episode_id
    ) AS place
    FROM (
        SELECT depth, user_id, topic_id, count(*) AS votes FROM others WHERE topic_id IS NOT NULL
        GROUP BY depth, user_id, topic_id
        QUALIFY row_number() OVER (PARTITION BY depth, user_id ORDER BY votes DESC, topic_id) = 1
    )
    JOIN (SELECT DISTINCT depth, user_id, episode_id FROM others) USING (depth, user_id)
    JOIN (SELECT DISTINCT episode_id, topic_id FROM topic_links) USING (episode_id, topic_id)
    JOIN episodes USING (episode_id)
    QUALIFY place <= 5
),
tested AS (SELECT count(*) AS test_users FROM users JOIN episodes ON episode_id = ep_fav)
SELECT depth, count(DISTINCT user_id) AS users_served, count(place) AS recommendations,
       count(DISTINCT episode_id) AS episodes_offered, test_users, count(*) FILTER (episode_id = ep_fav) AS hits,
       coalesce(sum(1 / place) FILTER (episode_id = ep_fav), 0) / nullif(test_users, 0) AS mean_reciprocal_rank
FROM depths LEFT JOIN lists USING (depth) LEFT JOIN users USING (user_id), tested
GROUP BY depth, test_users
