WITH compared AS (
    SELECT me.user_id, reached_id AS suggested_id, hops,
           (them.nationality = me.nationality AND them.age - me.age IN (0, 3)) IS TRUE AS same_background,
           (them.topico_fav = me.topico_fav AND them.ep_fav = me.ep_fav AND them.personagem_fav = me.personagem_fav)
               IS TRUE AS same_taste
    FROM (SELECT user_id, reached_id, min(hops) AS hops FROM walked GROUP BY ALL) w
    JOIN users me ON me.user_id = w.user_id
    JOIN users them ON them.user_id = reached_id
    WHERE hops >= 2 AND me.user_id <> reached_id
)
SELECT user_id,
       (row_number() OVER (
           PARTITION BY user_id ORDER BY hops, (same_background AND same_taste) DESC, suggested_id
       ))::INT AS place,
       suggested_id, hops, same_background, same_taste
FROM compared
WHERE same_background OR same_taste
QUALIFY place <= 4
