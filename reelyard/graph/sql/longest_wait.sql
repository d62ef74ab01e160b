SELECT hops, a.episode_id AS from_id, b.episode_id AS to_id, (b.ts - a.ts) // 86400 AS days
FROM (SELECT *, unnest([1, 5]) AS hops FROM placed) a JOIN placed b ON b.nth = a.nth + hops
WHERE b.ts - a.ts IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY hops ORDER BY b.ts - a.ts DESC, a.episode_id) = 1
