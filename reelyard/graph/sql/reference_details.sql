SELECT m.episode_id, reference_text, h.episode_id AS other_id, season, number, title
FROM mentions m JOIN happened_in h USING (reference_text) JOIN episodes e ON e.episode_id = h.episode_id
