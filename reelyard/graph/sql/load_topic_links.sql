SELECT * FROM topic_links
