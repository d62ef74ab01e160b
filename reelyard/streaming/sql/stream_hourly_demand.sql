SELECT requested_at::DATE AS request_date, hour(requested_at)::INT AS request_hour, category,
       count(DISTINCT request_seq) AS requests, sum(quantity)::BIGINT AS units,
       sum(price::DECIMAL(24, 2) * quantity)::DECIMAL(32, 2) AS list_value
FROM valid_lines
GROUP BY ALL
