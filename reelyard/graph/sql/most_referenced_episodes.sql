SELECT (row_number() OVER (ORDER BY count(reference_text) DESC, episode_id))::INT AS place, episode_id, season, number,
       title, count(reference_text) AS reference_count
FROM episodes LEFT JOIN happened_in USING (episode_id)
GROUP BY episode_id, season, number, title
QUALIFY place <= 10
