-- The tables built from the backlog alone, described per dataset and date.
WITH lines AS (
    SELECT * FROM complete_lines
    WHERE order_id IN (SELECT order_id FROM winning_orders)
        AND product_id IN (SELECT product_id FROM winning_products)
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY run_date DESC, source_file DESC) = 1
),
stored(dataset, date, key, gaps) AS (
    SELECT 'products', NULL::DATE, product_id, [department_id IS NULL, department IS NULL]
    FROM winning_products
    UNION ALL
    SELECT 'orders', date, order_id,
        [order_num IS NULL, order_timestamp IS NULL, total_amount IS NULL]
    FROM winning_orders
    UNION ALL
    SELECT 'order_items', date, id, [
        user_id IS NULL, days_since_prior_order IS NULL, add_to_cart_order IS NULL,
        reordered IS NULL, order_timestamp IS NULL, date IS NULL
    ]
    FROM lines
)
SELECT dataset, date, count(*) AS row_count, min(key) AS min_key, max(key) AS max_key,
    sum(list_sum(gaps::INT[]))::BIGINT AS null_cells
FROM stored
GROUP BY dataset, date
