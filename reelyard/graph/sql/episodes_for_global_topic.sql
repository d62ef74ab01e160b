SELECT place, topic_id, votes, episode_id, title, (SELECT count(DISTINCT src) FROM friendships) AS users_served
FROM first_links
JOIN (
    SELECT topico_fav AS topic_id, count(*) AS votes
    FROM friendships JOIN users ON user_id = dst
    WHERE topico_fav IS NOT NULL GROUP BY ALL ORDER BY votes DESC, topic_id LIMIT 1
) USING (topic_id)
