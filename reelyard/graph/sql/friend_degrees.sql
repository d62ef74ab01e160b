SELECT user_id, count(*) FILTER (src = user_id) AS out_degree, count(*) FILTER (dst = user_id) AS in_degree,
       count(edge) AS incident, count(DISTINCT src + dst - user_id) FILTER (src <> dst) AS neighbours
FROM users LEFT JOIN (SELECT *, unnest(list_distinct([src, dst])) AS user_id FROM friendships) USING (user_id)
GROUP BY user_id
