-- The parents that orphaned lines wait for.
WITH blocked(parent, parent_id, id, run_date, delivered) AS (
    SELECT 'orders', order_id, id, run_date, order_id IN (SELECT order_id FROM typed_orders)
    FROM screened_lines WHERE _rejection_reason = 'orphan_order_id'
    UNION ALL
    SELECT 'products', product_id, id, run_date,
        product_id IN (SELECT product_id FROM typed_products)
    FROM screened_lines WHERE _rejection_reason = 'orphan_product_id'
)
SELECT parent, parent_id, count(DISTINCT id) AS blocked_lines,
    min(run_date) AS first_run, max(run_date) AS last_run,
    if(bool_or(delivered), 'rejected', 'never_delivered') AS cause
FROM blocked
GROUP BY parent, parent_id
