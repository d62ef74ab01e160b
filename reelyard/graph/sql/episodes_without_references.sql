SELECT * FROM (
    SELECT episode_id, title, episode_id NOT IN (SELECT episode_id FROM mentions) AS mentions_none,
           episode_id NOT IN (SELECT episode_id FROM happened_in) AS hosts_none
    FROM episodes
)
WHERE mentions_none OR hosts_none
