SELECT src AS episode_id, dst AS prerequisite_id, hops, season, number, title
FROM distances JOIN episodes e ON e.episode_id = dst
