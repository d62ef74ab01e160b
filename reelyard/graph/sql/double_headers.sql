WITH days AS (SELECT *, (ts - (ts % 86400 + 86400) % 86400) // 86400 AS epoch_day FROM placed)
SELECT a.episode_id, a.title, b.episode_id AS next_id, b.title AS next_title, a.epoch_day
FROM days a JOIN days b ON b.nth = a.nth + 1 AND b.epoch_day = a.epoch_day
