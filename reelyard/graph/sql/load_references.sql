SELECT reference_text, coalesce(h.ids, []) AS happened_in, coalesce(m.ids, []) AS mentioned_by
FROM (SELECT DISTINCT reference_text FROM reference_rows WHERE reference_text IS NOT NULL)
LEFT JOIN (SELECT reference_text, list(episode_id ORDER BY episode_id) AS ids FROM happened_in GROUP BY ALL) h
    USING (reference_text)
LEFT JOIN (SELECT reference_text, list(episode_id ORDER BY episode_id) AS ids FROM mentions GROUP BY ALL) m
    USING (reference_text)
