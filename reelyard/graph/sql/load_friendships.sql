SELECT f.src AS user_id, f.dst AS friend_id, f.edge AS first_row_no, back.edge IS NOT NULL AS mutual
FROM friendships f LEFT JOIN friendships back ON back.src = f.dst AND back.dst = f.src
