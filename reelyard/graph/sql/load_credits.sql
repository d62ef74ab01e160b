SELECT * FROM credits
