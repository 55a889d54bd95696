-- The steps of loading a snapshot's backlog on 2025-08-01, as common table expressions.
stored_orders AS (
    SELECT * REPLACE (if(isnan(total_amount), NULL, total_amount) AS total_amount) FROM dwh_orders
),
raw_files AS (
    SELECT 'products' AS dataset, run_date, source_file FROM raw_products
    UNION ALL SELECT 'orders', run_date, source_file FROM raw_orders
    UNION ALL SELECT 'order_items', run_date, source_file FROM raw_order_items
),
-- Every text that occurs in a cell, with its reading as each type.
readings AS MATERIALIZED (
    SELECT
        cell,
        TRY_CAST(regexp_extract(cell, '^\s*([+-]?\d+)(\.\d*)?\s*$', 1) AS BIGINT) AS whole,
        TRY_CAST(
            regexp_extract(cell, '^\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)\s*$', 1) AS DOUBLE
        ) AS amount,
        TRY_CAST(regexp_extract(cell, '^\s*(\d{4}-\d\d?-\d\d?)([ T]|\s*$)', 1) AS DATE) AS day,
        TRY_CAST(
            nullif(parts.ymd, '') || ' ' || coalesce(nullif(parts.clock, ''), '00:00')
            || coalesce(nullif(parts.secs, ''), ':00') || coalesce(nullif(parts.tz, ''), 'Z')
            AS TIMESTAMPTZ
        ) AS moment
    FROM (
        SELECT cell, regexp_extract(
            cell,
            '^\s*(\d{4}-\d\d?-\d\d?)(?:[ T](\d\d:\d\d)(:\d\d(?:\.\d+)?)?(Z|[+-]\d\d:\d\d)?)?\s*$',
            ['ymd', 'clock', 'secs', 'tz']
        ) AS parts
        FROM (
            SELECT unnest([product_id, department_id]) AS cell FROM raw_products
            UNION SELECT unnest([order_num, order_timestamp, total_amount, date]) FROM raw_orders
            UNION SELECT unnest([reordered, order_timestamp, date]) FROM raw_order_items
        )
    )
),
typed_products AS (
    SELECT
        (SELECT whole FROM readings WHERE cell = r.product_id) AS product_id,
        (SELECT whole FROM readings WHERE cell = r.department_id) AS department_id,
        nullif(department, '') AS department,
        nullif(product_name, '') AS product_name,
        run_date, source_file
    FROM raw_products r
),
typed_orders AS (
    SELECT
        order_id,
        (SELECT TRY_CAST(whole AS INT) FROM readings WHERE cell = r.order_num) AS order_num,
        user_id,
        (SELECT moment FROM readings WHERE cell = r.order_timestamp) AS order_timestamp,
        (SELECT amount FROM readings WHERE cell = r.total_amount) AS total_amount,
        (SELECT day FROM readings WHERE cell = r.date) AS date,
        run_date, source_file
    FROM raw_orders r
),
typed_lines AS (
    SELECT
        id, order_id, user_id,
        TRY_CAST(trunc(days_since_prior_order) AS INT) AS days_since_prior_order,
        product_id,
        TRY_CAST(add_to_cart_order AS INT) AS add_to_cart_order,
        (SELECT TRY_CAST(whole AS INT) FROM readings WHERE cell = r.reordered) AS reordered,
        (SELECT moment FROM readings WHERE cell = r.order_timestamp) AS order_timestamp,
        (SELECT day FROM readings WHERE cell = r.date) AS date,
        run_date, source_file
    FROM raw_order_items r
),
screened_products AS (
    SELECT *,
        count(*) OVER same_key AS copies,
        CASE WHEN product_id IS NULL OR product_name IS NULL THEN 'null_required_field'
        END AS _rejection_reason
    FROM typed_products
    WINDOW same_key AS (PARTITION BY run_date, source_file, product_id)
    QUALIFY row_number() OVER (same_key ORDER BY department_id, department, product_name) = 1
),
screened_orders AS (
    SELECT *,
        count(*) OVER same_key AS copies,
        CASE
            WHEN order_id IS NULL OR user_id IS NULL OR date IS NULL THEN 'null_required_field'
            WHEN total_amount < 0 THEN 'negative_total_amount'
            WHEN date > DATE '2025-08-01' THEN 'future_order_date'
        END AS _rejection_reason
    FROM typed_orders
    WINDOW same_key AS (PARTITION BY run_date, source_file, order_id)
    QUALIFY row_number() OVER (
        same_key ORDER BY order_num, user_id, order_timestamp, total_amount, date
    ) = 1
),
winning_products AS (
    SELECT * EXCLUDE (copies, _rejection_reason) FROM screened_products
    WHERE _rejection_reason IS NULL
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY run_date DESC, source_file DESC) = 1
),
winning_orders AS (
    SELECT * EXCLUDE (copies, _rejection_reason) FROM screened_orders
    WHERE _rejection_reason IS NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY run_date DESC, source_file DESC) = 1
),
loaded_products AS (
    SELECT * FROM dwh_products ANTI JOIN winning_products USING (product_id)
    UNION ALL SELECT * EXCLUDE (run_date, source_file) FROM winning_products
),
loaded_orders AS (
    SELECT * FROM stored_orders ANTI JOIN winning_orders USING (order_id)
    UNION ALL SELECT * EXCLUDE (run_date, source_file) FROM winning_orders
),
screened_lines AS (
    SELECT *,
        count(*) OVER same_key AS copies,
        CASE
            WHEN id IS NULL OR order_id IS NULL OR product_id IS NULL THEN 'null_required_field'
            WHEN order_id NOT IN (SELECT order_id FROM loaded_orders) THEN 'orphan_order_id'
            WHEN product_id NOT IN (SELECT product_id FROM loaded_products) THEN 'orphan_product_id'
        END AS _rejection_reason
    FROM typed_lines
    WINDOW same_key AS (PARTITION BY run_date, source_file, id)
    QUALIFY row_number() OVER (
        same_key ORDER BY order_id, user_id, days_since_prior_order, product_id,
            add_to_cart_order, reordered, order_timestamp, date
    ) = 1
),
complete_lines AS (
    SELECT * EXCLUDE (copies, _rejection_reason) FROM screened_lines
    WHERE _rejection_reason IS DISTINCT FROM 'null_required_field'
),
winning_lines AS (
    SELECT * EXCLUDE (copies, _rejection_reason) FROM screened_lines
    WHERE _rejection_reason IS NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY run_date DESC, source_file DESC) = 1
),
loaded_lines AS (
    SELECT * FROM dwh_order_items ANTI JOIN winning_lines USING (id)
    UNION ALL SELECT * EXCLUDE (run_date, source_file) FROM winning_lines
)
