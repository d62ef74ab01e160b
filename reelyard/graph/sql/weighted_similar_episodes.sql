SELECT episode_id, (row_number() OVER (PARTITION BY episode_id ORDER BY sum(n - times) DESC, other_id))::INT AS place,
       other_id, other_title, sum(n - times) / n AS score,
       list({'label': label, 'weight': weight} ORDER BY topic_id) AS topics
FROM (SELECT *, (SELECT count(*) FROM episodes) AS n FROM topic_matches)
GROUP BY episode_id, other_id, other_title, n
QUALIFY place <= 10
