WITH ranked AS (
    SELECT *, row_number() OVER (ORDER BY sales DESC, prod_id) AS sales_rank, count(*) OVER () // 3 AS third,
           base * if(sales_rank <= third, 1.5, 1.2) AS wanted
    FROM (SELECT *, quan_in_stock::BIGINT + sales AS base FROM store_inventory)
    WHERE 5::BIGINT * quan_in_stock * sign(base) < abs(base)
)
SELECT prod_id, sales_rank, DATE '2024-07-14' AS date_low, quan_in_stock::BIGINT AS quan_low,
       DATE '2024-07-15' AS date_reordered, round(wanted)::BIGINT AS quan_reordered,
       DATE '2024-07-22' AS date_expected, round(quan_in_stock + wanted)::BIGINT AS new_stock
FROM ranked
WHERE sales_rank <= 2 * third
