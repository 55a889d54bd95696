-- Missing, failed and converted cells per run and column.
WITH raw_cells AS (
    SELECT 'products' AS dataset, * FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_products)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (run_date, source_file))))
    UNION ALL
    SELECT 'orders', * FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_orders)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (run_date, source_file))))
    UNION ALL
    SELECT 'order_items', * FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_order_items)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (run_date, source_file))))
),
typed_cells AS (
    SELECT 'products' AS dataset, * FROM (SELECT COLUMNS(*)::VARCHAR FROM typed_products)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (run_date, source_file))))
    UNION ALL
    SELECT 'orders', * FROM (SELECT COLUMNS(*)::VARCHAR FROM typed_orders)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (run_date, source_file))))
    UNION ALL
    SELECT 'order_items', * FROM (SELECT COLUMNS(*)::VARCHAR FROM typed_lines)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (run_date, source_file))))
),
delivered AS (
    SELECT dataset, run_date, source_file, column_name, count(*) AS cells,
        count(*) FILTER (cell IS NULL OR cell = '' OR (dataset <> 'products' AND cell IN (
            -- Texts that spreadsheet exports use for "no value".
            'NA', 'N/A', 'n/a', '#N/A', '#N/A N/A', '#NA', '<NA>', 'NULL', 'null', 'None',
            'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'
        ))) AS missing
    FROM raw_cells
    GROUP BY ALL
),
kept AS (
    SELECT dataset, run_date, source_file, column_name, count(cell) AS converted
    FROM typed_cells
    GROUP BY ALL
)
SELECT dataset, run_date::DATE AS run_date, column_name,
    sum(missing)::BIGINT AS missing_cells,
    sum(cells - missing - converted)::BIGINT AS failed_cells,
    sum(converted)::BIGINT AS converted_cells,
    count(*) FILTER (cells > missing + converted) AS files_with_failures
FROM delivered JOIN kept USING (dataset, run_date, source_file, column_name)
GROUP BY ALL
