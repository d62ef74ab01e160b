SELECT me.user_id, me.topico_fav AS own_topic,
       coalesce(list(dst ORDER BY dst) FILTER (dst IS NOT NULL), []) AS friend_ids,
       coalesce(list(them.topico_fav ORDER BY dst) FILTER (dst IS NOT NULL), []) AS friend_topics
FROM users me LEFT JOIN friendships ON src = me.user_id LEFT JOIN users them ON them.user_id = dst
GROUP BY me.user_id, me.topico_fav
