SELECT * FROM topic_rarity
