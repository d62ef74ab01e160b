WITH sellers AS (SELECT (month_start + INTERVAL 1 MONTH)::DATE AS as_of, prod_id FROM best_sellers),
spenders AS (
    SELECT as_of, customerid,
           (row_number() OVER (PARTITION BY as_of ORDER BY sum(totalamount) DESC, customerid))::INT AS spend_rank,
           sum(totalamount)::DECIMAL(22, 2) AS total_spent
    FROM store_orders
    JOIN store_customers USING (customerid)
    JOIN (SELECT DISTINCT as_of FROM sellers) ON orderdate < as_of
    WHERE age > 50
    GROUP BY as_of, customerid
)
SELECT * FROM spenders
SEMI JOIN (SELECT as_of, customerid FROM store_orderlines JOIN sellers USING (prod_id) WHERE orderdate < as_of)
    USING (as_of, customerid)
WHERE spend_rank <= 1000
