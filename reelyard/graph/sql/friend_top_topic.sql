SELECT * FROM friend_topics
