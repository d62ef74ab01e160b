SELECT * FROM seasons
