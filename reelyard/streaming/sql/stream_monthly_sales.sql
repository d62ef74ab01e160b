SELECT date_trunc('month', orderdate)::DATE AS month_start, prod_id, count(*) AS line_count,
       sum(quantity)::BIGINT AS units, max(orderdate) AS last_sold
FROM store_orderlines
GROUP BY ALL
