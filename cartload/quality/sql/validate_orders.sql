-- The surviving orders with their first broken rule.
SELECT * EXCLUDE (copies) FROM screened_orders
