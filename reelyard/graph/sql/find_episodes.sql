SELECT episode_id, title, date_aired, if(episode_id IN (5, 6, 7), 'id', 'title') AS matched_by
FROM episodes
WHERE episode_id IN (5, 6, 7) OR title = 'Opening Night'
