SELECT a.episode_id, (b.nth - a.nth)::INT AS hops, b.episode_id AS next_id, b.title AS next_title
FROM placed a JOIN placed b ON b.nth BETWEEN a.nth AND a.nth + 5
