SELECT prod_id, quan_in_stock::BIGINT AS quan_in_stock, sales::BIGINT AS sales, quan_in_stock / base AS stock_ratio,
       row_number() OVER (ORDER BY sales DESC, prod_id) AS sales_rank,
       CASE WHEN sales_rank <= count(*) OVER () // 3 THEN 'top'
            WHEN sales_rank <= 2 * (count(*) OVER () // 3) THEN 'middle'
            ELSE 'none' END AS reorder_group
FROM (SELECT *, quan_in_stock::BIGINT + sales AS base FROM store_inventory)
WHERE 5::BIGINT * quan_in_stock * sign(base) < abs(base)
