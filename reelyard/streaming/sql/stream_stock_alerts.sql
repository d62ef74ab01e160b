WITH course AS (
    SELECT prod_id, request_seq, quan_in_stock::BIGINT AS opening, quan_in_stock::BIGINT + sales AS base,
           (quan_in_stock - sum(quantity) OVER (PARTITION BY prod_id ORDER BY request_seq))::BIGINT AS stock_left
    FROM valid_lines JOIN store_inventory USING (prod_id)
)
SELECT prod_id, alert, min(request_seq) AS request_seq, arg_min(stock_left, request_seq) AS stock_left
FROM (
    SELECT *, 'low' AS alert FROM course
    WHERE 5 * stock_left * sign(base) < abs(base) AND 5 * opening * sign(base) >= abs(base)
    UNION ALL
    SELECT *, 'oversold' FROM course WHERE stock_left < 0 AND opening >= 0
)
GROUP BY ALL
