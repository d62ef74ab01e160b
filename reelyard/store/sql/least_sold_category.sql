SELECT * FROM slowest
