SELECT * FROM discount_list
