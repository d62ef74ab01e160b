SELECT *, 1 - times / trails AS weight
FROM (
    SELECT user_id, hops, topic_id, count(topic_id) AS times,
           (sum(count(*)) OVER (PARTITION BY user_id, hops))::BIGINT AS trails
    FROM trail_ends WHERE hops <= 2 GROUP BY user_id, hops, topic_id
)
