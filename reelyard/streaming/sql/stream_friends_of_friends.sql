SELECT user_id, reached_id, count(*) AS trails FROM walked WHERE hops = 2 GROUP BY ALL
