-- Rows per table and date once the delivered orders are loaded.
SELECT table_name, date, count(*) AS row_count
FROM (
    SELECT 'products' AS table_name, NULL::DATE AS date FROM dwh_products
    UNION ALL SELECT 'orders', date FROM loaded_orders
    UNION ALL SELECT 'order_items', date FROM dwh_order_items
)
GROUP BY table_name, date
