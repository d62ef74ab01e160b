-- Common table expressions that the store's definitions build on. The run day is 2024-07-15.
requests AS (SELECT DISTINCT * FROM purchase_requests),
request_lines AS (
    SELECT l.*, p.price, p.category
    FROM (
        SELECT request_seq, requested_at, customerid, generate_subscripts(prods, 1)::INT AS line,
               unnest(prods) AS prod_id, unnest(list_resize(coalesce(quantities, []), len(prods))) AS quantity
        FROM requests WHERE len(prods) > 0
    ) l
    LEFT JOIN store_products p USING (prod_id)
),
validated AS (
    SELECT request_seq, customerid, coalesce(len(prods), 0)::INT AS line_count,
           CASE WHEN c.customerid IS NULL THEN 'unknown_customer'
                WHEN prods IS NULL OR quantities IS NULL OR len(prods) = 0 OR len(prods) <> len(quantities)
                     OR list_count(quantities) < len(quantities) OR list_min(quantities) < 1 THEN 'malformed'
                WHEN first_unknown IS NOT NULL THEN 'unknown_product'
                ELSE 'valid' END AS status,
           CASE WHEN status = 'unknown_product' THEN first_unknown END AS bad_line
    FROM requests
    LEFT JOIN store_customers c USING (customerid)
    LEFT JOIN (SELECT request_seq, min(line) AS first_unknown FROM request_lines WHERE price IS NULL GROUP BY ALL)
        USING (request_seq)
),
valid_lines AS (
    SELECT * FROM request_lines WHERE request_seq IN (SELECT request_seq FROM validated WHERE status = 'valid')
),
scarce AS (
    SELECT prod_id, quan_in_stock::BIGINT AS stock, row_number() OVER (ORDER BY prod_id) AS slot
    FROM store_inventory JOIN valid_lines USING (prod_id)
    GROUP BY prod_id, quan_in_stock HAVING sum(quantity) > quan_in_stock
),
queue AS MATERIALIZED (
    SELECT request_seq, row_number() OVER (ORDER BY request_seq) AS turn,
           list({'line': line, 'prod_id': prod_id, 'slot': slot, 'quantity': quantity, 'own': own} ORDER BY line)
               AS asks
    FROM (
        SELECT *, (sum(quantity) OVER (PARTITION BY request_seq, prod_id ORDER BY line))::BIGINT AS own
        FROM valid_lines JOIN scarce USING (prod_id)
    )
    GROUP BY request_seq
),
-- The requests one at a time, carrying the stock of the scarce products along as a list.
served(turn, stocks) AS (
    SELECT 0::BIGINT, (SELECT list(stock ORDER BY slot) FROM scarce)
    UNION ALL
    SELECT q.turn,
           CASE WHEN len([a FOR a IN asks IF a.own > stocks[a.slot]]) > 0 THEN stocks
                ELSE list_transform(stocks, lambda x, i: x - coalesce(list_max([a.own FOR a IN asks IF a.slot = i]), 0))
           END
    FROM served s JOIN queue q ON q.turn = s.turn + 1
),
admitted AS (
    SELECT request_seq, customerid,
           CASE WHEN status <> 'valid' THEN status WHEN short IS NULL THEN 'accepted' ELSE 'out_of_stock' END AS status,
           short.line AS short_line, short.prod_id AS short_prod_id,
           stocks[short.slot] - short.own + short.quantity AS stock_left
    FROM validated
    LEFT JOIN (
        SELECT request_seq, stocks, [a FOR a IN asks IF a.own > stocks[a.slot]][1] AS short
        FROM served s JOIN queue q ON q.turn = s.turn + 1
    ) USING (request_seq)
),
inventory_after AS (
    SELECT prod_id, coalesce(units, 0) AS units_taken, quan_in_stock - coalesce(units, 0) AS quan_in_stock,
           sales + coalesce(units, 0) AS sales
    FROM store_inventory
    LEFT JOIN (
        SELECT prod_id, sum(quantity)::BIGINT AS units
        FROM valid_lines JOIN admitted USING (request_seq) WHERE status = 'accepted' GROUP BY ALL
    ) USING (prod_id)
),
discount_list AS (
    SELECT (row_number() OVER (ORDER BY quan_in_stock DESC, prod_id))::INT AS list_position, prod_id, price,
           quan_in_stock::BIGINT AS quan_in_stock
    FROM store_products JOIN store_inventory USING (prod_id)
    WHERE price < 15 QUALIFY list_position <= 50
),
slowest AS (
    SELECT category, sum(sales)::BIGINT AS units_sold, count(*) AS products
    FROM store_products JOIN store_inventory USING (prod_id)
    GROUP BY category ORDER BY units_sold, category LIMIT 1
),
best_sellers AS (
    SELECT month_start, (row_number() OVER (PARTITION BY month_start ORDER BY units DESC, prod_id))::INT AS place,
           prod_id, units
    FROM (
        SELECT date_trunc('month', orderdate)::DATE AS month_start, prod_id, sum(quantity)::BIGINT AS units
        FROM store_orderlines GROUP BY ALL
    )
    QUALIFY place <= 50
),
best AS (
    SELECT * FROM (
        SELECT customerid, (row_number() OVER (ORDER BY sum(totalamount) DESC, customerid))::INT AS spend_rank,
               sum(totalamount)::DECIMAL(22, 2) AS total_spent
        FROM store_orders JOIN store_customers USING (customerid) WHERE age > 50 GROUP BY customerid
    )
    WHERE spend_rank <= 1000 AND customerid IN (
        SELECT customerid FROM store_orderlines JOIN best_sellers USING (prod_id) WHERE month_start = DATE '2024-06-01'
    )
),
-- From here on, everything comes once for the compounding rules and once for the flat ones.
tiered AS (
    SELECT *,
           CASE WHEN status <> 'accepted' THEN NULL
                WHEN request_seq = min(request_seq) OVER (PARTITION BY flat, customerid, status)
                     AND NOT EXISTS (SELECT 1 FROM store_orderlines h WHERE h.customerid = r.customerid) THEN 'first'
                WHEN customerid IN (SELECT customerid FROM best) THEN 'best'
                ELSE 'regular' END AS tier
    FROM (
        SELECT false AS flat, request_seq, customerid, status FROM admitted
        UNION ALL
        SELECT true, request_seq, customerid,
               CASE status WHEN 'valid' THEN 'accepted' WHEN 'unknown_product' THEN 'ignored' ELSE status END
        FROM validated
    ) r
),
factored AS MATERIALIZED (
    SELECT t.flat, t.tier, l.*,
           CASE WHEN tier = 'first' AND if(flat, list_position = line, list_position IS NOT NULL) THEN 0.85
                WHEN tier = 'best' AND category = (SELECT category FROM slowest) THEN 0.80
                ELSE 1.00 END::DECIMAL(3, 2) AS factor
    FROM tiered t JOIN valid_lines l USING (request_seq) LEFT JOIN discount_list USING (prod_id)
    WHERE status = 'accepted'
),
running(flat, request_seq, line, net) AS (
    SELECT flat, request_seq, 0, 0::DECIMAL(12, 2) FROM tiered WHERE status = 'accepted'
    UNION ALL
    SELECT f.flat, f.request_seq, f.line,
           try_cast(round((net + price::DECIMAL(24, 2) * factor) * if(f.flat, 1, quantity), 2) AS DECIMAL(12, 2))
    FROM running r JOIN factored f ON f.flat = r.flat AND f.request_seq = r.request_seq AND f.line = r.line + 1
),
booked AS (
    SELECT flat, request_seq, customerid, status,
           CASE WHEN status = 'accepted' THEN row_number() OVER (PARTITION BY flat, status ORDER BY request_seq)
                + (SELECT coalesce(max(orderid), 0) FROM store_orders) END AS orderid,
           tier, netamount, tax, (netamount + tax)::DECIMAL(12, 2) AS totalamount
    FROM tiered
    LEFT JOIN (
        SELECT flat, request_seq, arg_max_null(net, line) AS netamount,
               round(netamount * 0.1212, 2)::DECIMAL(12, 2) AS tax
        FROM running GROUP BY flat, request_seq HAVING abs(netamount + tax) < 10000000000
    ) USING (flat, request_seq)
)
