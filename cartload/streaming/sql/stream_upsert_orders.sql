-- The orders table after a batch load of the same rows.
SELECT * FROM loaded_orders
