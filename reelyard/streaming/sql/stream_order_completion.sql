SELECT orderid,
       CASE WHEN totalamount IS NULL THEN 'no_order'
            WHEN count(prod_id) = 0 THEN 'no_lines'
            ELSE 'matched' END AS status,
       totalamount, count(prod_id) AS line_count, coalesce(sum(quantity), 0)::BIGINT AS units
FROM store_orders FULL JOIN store_orderlines USING (orderid)
GROUP BY orderid, totalamount
