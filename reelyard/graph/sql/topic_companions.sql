SELECT episode_id, title,
       coalesce(list(topic_id ORDER BY topic_id) FILTER (label IS DISTINCT FROM 'Divorce'), []) AS other_topic_ids,
       coalesce(list(label ORDER BY topic_id) FILTER (label IS DISTINCT FROM 'Divorce'), []) AS other_labels
FROM (SELECT DISTINCT episode_id, topic_id FROM topic_links)
JOIN topics USING (topic_id)
JOIN episodes USING (episode_id)
GROUP BY episode_id, title
HAVING bool_or(label = 'Divorce')
