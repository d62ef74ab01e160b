SELECT episode_id, season, title, viewers, row_number() OVER (ORDER BY viewers DESC, episode_id) = 1 AS overall_best
FROM episodes
WHERE viewers IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY season ORDER BY viewers DESC, episode_id) = 1
