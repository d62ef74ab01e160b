WITH sets AS (
    SELECT *, count(*) OVER (PARTITION BY episode_id) AS size
    FROM (SELECT DISTINCT episode_id, topic_id FROM topic_links)
)
SELECT a.episode_id, b.episode_id AS other_id, count(*) AS shared_topics,
       count(*) / (a.size + b.size - count(*)) AS similarity
FROM sets a JOIN sets b ON a.topic_id = b.topic_id AND a.episode_id < b.episode_id
GROUP BY a.episode_id, b.episode_id, a.size, b.size
HAVING similarity >= 0.5
