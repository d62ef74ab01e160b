SELECT * FROM inventory_after
