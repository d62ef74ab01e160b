SELECT * EXCLUDE (flat, orderid) FROM booked WHERE NOT flat
