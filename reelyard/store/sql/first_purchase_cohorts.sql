WITH dated AS (
    SELECT *, date_trunc('month', min(orderdate) OVER (PARTITION BY customerid))::DATE AS cohort_month
    FROM store_orderlines WHERE customerid IS NOT NULL
)
SELECT cohort_month, datediff('month', cohort_month, orderdate)::INT AS months_later, cohort_size,
       count(DISTINCT customerid) AS active_customers, count(DISTINCT orderid) AS order_count,
       sum(quantity)::BIGINT AS units
FROM dated
JOIN (SELECT cohort_month, count(DISTINCT customerid) AS cohort_size FROM dated GROUP BY ALL) USING (cohort_month)
GROUP BY ALL
