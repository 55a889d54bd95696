-- The fate of each file's rows.
WITH survivors(dataset, run_date, source_file, key, copies, reason) AS (
    SELECT 'products', run_date, source_file, product_id, copies, _rejection_reason
    FROM screened_products
    UNION ALL
    SELECT 'orders', run_date, source_file, order_id, copies, _rejection_reason FROM screened_orders
    UNION ALL
    SELECT 'order_items', run_date, source_file, id, copies, _rejection_reason FROM screened_lines
),
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY dataset, key, reason ORDER BY run_date DESC, source_file DESC
    ) AS place
    FROM survivors
)
SELECT dataset, run_date, source_file,
    sum(copies)::BIGINT AS rows_read,
    sum(copies - 1)::BIGINT AS duplicates,
    count(reason) AS rejected,
    count(*) FILTER (reason IS NULL AND place > 1) AS superseded,
    count(*) FILTER (reason IS NULL AND place = 1) AS winners
FROM ranked
GROUP BY dataset, run_date, source_file
