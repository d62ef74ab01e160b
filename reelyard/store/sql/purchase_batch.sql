SELECT * EXCLUDE (flat) FROM booked WHERE NOT flat
