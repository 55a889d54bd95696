-- Each state a product had after a run.
WITH states AS (
    SELECT *, NULL::DATE AS run_date FROM dwh_products
    UNION ALL
    SELECT product_id, department_id, department, product_name, run_date
    FROM screened_products
    WHERE _rejection_reason IS NULL
    QUALIFY row_number() OVER (PARTITION BY product_id, run_date ORDER BY source_file DESC) = 1
),
changes AS (
    SELECT * FROM states
    QUALIFY (department_id, department, product_name) IS DISTINCT FROM
        lag((department_id, department, product_name))
        OVER (PARTITION BY product_id ORDER BY run_date NULLS FIRST)
)
SELECT * EXCLUDE (run_date), (row_number() OVER history)::INT AS version,
    run_date AS valid_from, lead(run_date) OVER history AS valid_to
FROM changes
WINDOW history AS (PARTITION BY product_id ORDER BY run_date NULLS FIRST)
