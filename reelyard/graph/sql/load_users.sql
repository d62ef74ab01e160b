SELECT *, row_no IN (SELECT row_no FROM users) AS is_profile,
       ep_fav IS NOT NULL AND ep_fav NOT IN (SELECT episode_id FROM episodes) AS episode_is_stub,
       topico_fav IS NOT NULL AND topico_fav NOT IN (SELECT topic_id FROM topics) AS topic_is_stub
FROM user_records
