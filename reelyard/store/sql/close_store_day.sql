WITH ranked AS (
    SELECT prod_id, row_number() OVER (ORDER BY sales DESC, prod_id) AS sales_rank, count(*) OVER () // 3 AS third,
           base * CASE WHEN sales_rank <= third THEN 1.5 WHEN sales_rank <= 2 * third THEN 1.2 END AS wanted
    FROM (SELECT *, quan_in_stock + sales AS base FROM inventory_after)
    WHERE 5 * quan_in_stock * sign(base) < abs(base)
)
SELECT prod_id, quan_in_stock + units_taken AS opening_stock, units_taken AS units_sold,
       round(coalesce(wanted, 0))::BIGINT AS quan_reordered,
       round(quan_in_stock + coalesce(wanted, 0))::BIGINT AS closing_stock, sales AS closing_sales
FROM inventory_after LEFT JOIN ranked USING (prod_id)
