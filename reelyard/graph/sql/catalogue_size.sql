SELECT count(*) AS episode_count, count(DISTINCT season) AS season_count, min(episode_id) AS first_episode_id,
       max(episode_id) AS last_episode_id
FROM episodes
