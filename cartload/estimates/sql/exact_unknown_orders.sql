-- Order ids on delivered lines that no stored or delivered order has.
SELECT order_id, count(*) AS line_count
FROM raw_order_items ANTI JOIN dwh_orders USING (order_id) ANTI JOIN raw_orders USING (order_id)
WHERE order_id IS NOT NULL
GROUP BY order_id
