SELECT short_prod_id AS prod_id, count(DISTINCT request_seq) AS lost_requests,
       count(DISTINCT a.customerid) AS lost_customers, min(request_seq) AS first_request_seq,
       sum(quantity)::BIGINT AS lost_units, sum(price::DECIMAL(24, 2) * quantity)::DECIMAL(32, 2) AS lost_value
FROM admitted a JOIN valid_lines USING (request_seq)
WHERE status = 'out_of_stock'
GROUP BY short_prod_id
