SELECT me.user_id, (row_number() OVER (PARTITION BY me.user_id ORDER BY hops, reached_id))::INT AS place,
       reached_id AS suggested_id, hops
FROM walked w JOIN users me ON me.user_id = w.user_id JOIN users them ON them.user_id = reached_id
WHERE hops >= 2 AND (
    them.nationality = me.nationality AND them.age - me.age IN (0, 3)
    OR them.topico_fav = me.topico_fav AND them.ep_fav = me.ep_fav AND them.personagem_fav = me.personagem_fav
)
QUALIFY place <= 4
