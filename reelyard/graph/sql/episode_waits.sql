SELECT a.episode_id, a.title, b.episode_id AS next_id, b.title AS next_title, (b.ts - a.ts) // 86400 AS days_wait,
       b.episode_id = a.episode_id + 1 AS consecutive
FROM placed a JOIN placed b ON b.nth = a.nth + 1
