SELECT a.person AS writer1, b.person AS writer2, label, count(*) AS times
FROM credits a
JOIN credits b USING (episode_id, credit)
JOIN topic_links USING (episode_id)
JOIN topics USING (topic_id)
WHERE credit = 'writer' AND a.person <> b.person
GROUP BY ALL
