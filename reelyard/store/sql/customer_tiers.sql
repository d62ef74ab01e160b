SELECT customerid, count(prod_id) AS history_lines,
       CASE WHEN count(prod_id) = 0 THEN 'first'
            WHEN customerid IN (SELECT customerid FROM best) THEN 'best'
            ELSE 'regular' END AS tier
FROM store_customers LEFT JOIN store_orderlines USING (customerid)
GROUP BY customerid
