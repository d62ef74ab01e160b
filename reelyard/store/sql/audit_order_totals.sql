SELECT * FROM (
    SELECT orderid, round(netamount * 0.1212, 2)::DECIMAL(12, 2) AS expected_tax,
           tax <> round(netamount * 0.1212, 2) AS tax_wrong, totalamount <> netamount + tax AS total_wrong,
           count(prod_id) AS line_count,
           count(prod_id) FILTER (l.orderdate <> o.orderdate OR l.customerid IS DISTINCT FROM o.customerid)
               AS stray_lines
    FROM store_orders o LEFT JOIN store_orderlines l USING (orderid)
    GROUP BY ALL
)
WHERE tax_wrong OR total_wrong OR line_count = 0 OR stray_lines > 0
