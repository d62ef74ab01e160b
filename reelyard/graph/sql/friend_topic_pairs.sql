SELECT src AS user_id, dst AS friend_id, [me.topico_fav, them.topico_fav] AS topics
FROM friendships JOIN users me ON me.user_id = src JOIN users them ON them.user_id = dst
