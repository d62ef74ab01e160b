SELECT c.actor, count(DISTINCT c.character_name) AS roles, count(DISTINCT episode_id) AS episode_count,
       count(DISTINCT other.character_name) AS met, (SELECT count(*) FROM characters) - met AS never_met
FROM characters c JOIN appearances own USING (character_name) JOIN appearances other USING (episode_id)
WHERE c.actor IS NOT NULL
GROUP BY c.actor
