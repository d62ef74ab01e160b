SELECT user_id, hops, reached_id, count(*) AS trails FROM walked WHERE hops IN (2, 3) GROUP BY ALL
