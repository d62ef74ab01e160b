SELECT src AS episode_id, dst AS other_id, reference_count, first_text, season, number, title
FROM links JOIN episodes e ON e.episode_id = dst
