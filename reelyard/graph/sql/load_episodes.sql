SELECT * FROM episodes
