SELECT * EXCLUDE (customerid) FROM admitted
