SELECT tier, category, count(DISTINCT request_seq) AS requests, count(*) AS line_count,
       count(*) FILTER (factor < 1) AS discounted_lines, sum(quantity)::BIGINT AS units,
       sum(price::DECIMAL(24, 2) * quantity)::DECIMAL(32, 2) AS list_value,
       sum(price::DECIMAL(24, 2) * quantity * (1 - factor))::DECIMAL(34, 4) AS discount_value
FROM factored
WHERE NOT flat
GROUP BY ALL
