SELECT episode_id, title, count(*) AS writer_count
FROM episodes JOIN credits USING (episode_id)
WHERE credit = 'writer'
GROUP BY ALL
HAVING count(*) > 2
