SELECT r.user_id, e.episode_id, e.title, min(hops) AS hops, count(*)::INT AS needed_for
FROM recommended r JOIN distances ON src = r.episode_id JOIN episodes e ON e.episode_id = dst
WHERE NOT EXISTS (SELECT 1 FROM recommended own WHERE own.user_id = r.user_id AND own.episode_id = dst)
GROUP BY ALL
