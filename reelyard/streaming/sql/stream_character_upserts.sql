SELECT * FROM characters
