SELECT * FROM validated
