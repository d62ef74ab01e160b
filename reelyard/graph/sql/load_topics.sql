SELECT topic_id, label, t.topic_id IS NULL AS is_stub, coalesce(fan_rows, 0) AS fan_rows
FROM topics t
FULL JOIN (
    SELECT topico_fav AS topic_id, count(*) AS fan_rows FROM user_records WHERE topico_fav IS NOT NULL GROUP BY ALL
) USING (topic_id)
