SELECT person AS writer, label, count(*) AS times
FROM credits JOIN topic_links USING (episode_id) JOIN topics USING (topic_id)
WHERE credit = 'writer'
GROUP BY ALL
