SELECT episode_id,
       (row_number() OVER (PARTITION BY episode_id ORDER BY count(*) DESC, other_title NULLS LAST))::INT AS place,
       other_title, count(*) AS times, coalesce(list(label ORDER BY label) FILTER (label IS NOT NULL), []) AS topics
FROM topic_matches
GROUP BY episode_id, other_title
QUALIFY place <= 10
