WITH items AS (SELECT DISTINCT orderid, prod_id FROM store_orderlines SEMI JOIN store_products USING (prod_id)),
baskets AS (SELECT prod_id, count(*) AS n FROM items GROUP BY prod_id),
pairs AS (
    SELECT a.prod_id, b.prod_id AS other_id, count(*) AS shared_orders
    FROM items a JOIN items b ON a.orderid = b.orderid AND a.prod_id <> b.prod_id GROUP BY ALL HAVING count(*) >= 2
),
scored AS (
    SELECT pairs.*, shared_orders / (a.n + b.n - shared_orders) AS similarity, shared_orders / a.n AS confidence,
           shared_orders * (SELECT count(DISTINCT orderid) FROM items) / (a.n * b.n) AS lift
    FROM pairs JOIN baskets a USING (prod_id) JOIN baskets b ON b.prod_id = other_id
)
SELECT prod_id, (row_number() OVER (PARTITION BY prod_id ORDER BY similarity DESC, other_id))::INT AS place,
       * EXCLUDE (prod_id)
FROM scored QUALIFY place <= 5
