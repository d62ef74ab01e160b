SELECT a.src AS user_id, 2 AS hops, b.dst AS reached_id, [a.src, a.dst, b.dst] AS path
FROM friendships a JOIN friendships b ON b.src = a.dst AND a.edge <> b.edge
