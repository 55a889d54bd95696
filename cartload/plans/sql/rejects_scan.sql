-- The rejects of all datasets side by side.
SELECT * EXCLUDE (source_file, copies)
FROM (
    SELECT 'products' AS dataset, * FROM screened_products
    UNION ALL BY NAME SELECT 'orders' AS dataset, * FROM screened_orders
    UNION ALL BY NAME SELECT 'order_items' AS dataset, * FROM screened_lines
)
WHERE _rejection_reason IS NOT NULL
