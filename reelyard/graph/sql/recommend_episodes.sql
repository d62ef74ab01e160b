SELECT * FROM recommended
