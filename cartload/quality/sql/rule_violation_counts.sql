-- Survivors that break each rule, and those rejected for it.
WITH verdicts(dataset, run_date, rule, broken, reason) AS (
    SELECT 'products', run_date, 'null_required_field',
        product_id IS NULL OR product_name IS NULL, _rejection_reason
    FROM screened_products
    UNION ALL
    SELECT 'orders', run_date, 'null_required_field',
        order_id IS NULL OR user_id IS NULL OR date IS NULL, _rejection_reason
    FROM screened_orders
    UNION ALL
    SELECT 'orders', run_date, 'negative_total_amount', total_amount < 0, _rejection_reason
    FROM screened_orders
    UNION ALL
    SELECT 'orders', run_date, 'future_order_date', date > DATE '2025-08-01', _rejection_reason
    FROM screened_orders
    UNION ALL
    SELECT 'order_items', run_date, 'null_required_field',
        id IS NULL OR order_id IS NULL OR product_id IS NULL, _rejection_reason
    FROM screened_lines
)
SELECT dataset, run_date, rule,
    count(*) FILTER (broken) AS violations, count(*) FILTER (reason = rule) AS rejections
FROM verdicts
GROUP BY dataset, run_date, rule
