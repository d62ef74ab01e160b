SELECT * FROM (
    SELECT prod_id,
           CASE WHEN price IS NULL THEN 'unknown_product'
                WHEN sales IS NULL THEN 'no_inventory'
                WHEN sales <> coalesce(units, 0) THEN 'counter_differs' END AS finding,
           sales::BIGINT AS counter_units, coalesce(units, 0)::BIGINT AS line_units
    FROM store_products
    FULL JOIN store_inventory USING (prod_id)
    FULL JOIN (SELECT prod_id, sum(quantity) AS units FROM store_orderlines GROUP BY ALL) USING (prod_id)
)
WHERE finding IS NOT NULL
