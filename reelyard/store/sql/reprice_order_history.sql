WITH RECURSIVE lines AS MATERIALIZED (
    SELECT orderid, row_number() OVER (PARTITION BY orderid ORDER BY orderlineid) AS nth,
           price::DECIMAL(24, 2) AS price, quantity
    FROM store_orderlines LEFT JOIN store_products USING (prod_id)
),
nets(orderid, nth, net) AS (
    SELECT DISTINCT orderid, 0::BIGINT, 0::DECIMAL(12, 2) FROM lines
    UNION ALL
    SELECT l.orderid, l.nth, try_cast((net + price) * quantity AS DECIMAL(12, 2))
    FROM nets n JOIN lines l ON l.orderid = n.orderid AND l.nth = n.nth + 1
)
SELECT orderid, count(*) AS line_count,
       CASE WHEN count(price) = count(*) THEN sum(price)::DECIMAL(22, 2) END AS flat_net,
       CASE WHEN count(price) = count(*) THEN sum(price * quantity)::DECIMAL(32, 2) END AS linear_net,
       arg_max_null(net, nth) AS compounding_net, any_value(netamount) AS charged_net
FROM lines JOIN nets USING (orderid, nth) LEFT JOIN store_orders USING (orderid)
GROUP BY orderid
