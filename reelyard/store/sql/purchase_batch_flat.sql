SELECT * EXCLUDE (flat) FROM booked WHERE flat
