SELECT request_seq, line::BIGINT AS orderlineid, customerid, prod_id, quantity, DATE '2024-07-15' AS orderdate,
       price, factor, net AS running_net
FROM factored JOIN running USING (flat, request_seq, line)
WHERE NOT flat
