SELECT character_name, actor
FROM characters
WHERE character_name NOT IN (
    SELECT other.character_name
    FROM characters c JOIN appearances own USING (character_name) JOIN appearances other USING (episode_id)
    WHERE c.actor = 'Semund Musepassen'
)
