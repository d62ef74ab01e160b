SELECT a.season, a.next_season, a.last_episode_id, b.first_episode_id, (opener.ts - finale.ts) // 86400 AS days,
       row_number() OVER (ORDER BY opener.ts - finale.ts DESC, a.season) AS wait_rank
FROM seasons a
JOIN seasons b ON b.season = a.next_season
JOIN episodes finale ON finale.episode_id = a.last_episode_id
JOIN episodes opener ON opener.episode_id = b.first_episode_id
WHERE opener.ts - finale.ts IS NOT NULL
