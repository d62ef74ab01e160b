SELECT user_id, place, topic_id, episode_id, title FROM friend_topics JOIN first_links USING (topic_id)
