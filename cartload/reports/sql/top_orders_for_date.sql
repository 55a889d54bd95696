-- The ten largest orders of 2025-04-01.
SELECT order_id, user_id, total_amount, order_timestamp
FROM stored_orders
WHERE date = DATE '2025-04-01'
ORDER BY total_amount DESC NULLS LAST, order_id
LIMIT 10
