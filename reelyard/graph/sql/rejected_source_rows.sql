WITH needs(source_table, row_no, complete, episode_ids, user_ids) AS (
    SELECT 'episode_rows', row_no, INT(number_overall) IS NOT NULL, []::BIGINT[], []::BIGINT[] FROM episode_rows
    UNION ALL SELECT 'user_rows', row_no, INT(user_id) IS NOT NULL, [], [] FROM user_rows
    UNION ALL SELECT 'character_rows', row_no, character_name IS NOT NULL, [INT(episode_id)], [] FROM character_rows
    UNION ALL SELECT 'topic_rows', row_no, INT(topic_id) IS NOT NULL AND FLOAT(score) IS NOT NULL, [INT(episode_id)], []
              FROM topic_rows
    UNION ALL SELECT 'reference_rows', row_no, reference_text IS NOT NULL,
                     [INT(referenced_episode_id), INT(referencing_episode_id)], [] FROM reference_rows
    UNION ALL SELECT 'friendship_rows', row_no, true, [], [INT(id1), INT(id2)] FROM friendship_rows
)
SELECT source_table, row_no, min(reason) AS reason
FROM (
    SELECT source_table, row_no, 'bad_key' AS reason FROM needs
    WHERE NOT complete OR list_count(episode_ids || user_ids) < len(episode_ids || user_ids)
    UNION ALL
    SELECT source_table, row_no, 'dangling' FROM needs, unnest(episode_ids) named(id)
    WHERE id NOT IN (SELECT episode_id FROM episodes)
    UNION ALL
    SELECT source_table, row_no, 'dangling' FROM needs, unnest(user_ids) named(id)
    WHERE id NOT IN (SELECT user_id FROM users)
)
GROUP BY ALL
