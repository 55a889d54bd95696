-- The stored lines after merging every complete delivered line.
WITH batch AS (
    SELECT * EXCLUDE (run_date, source_file) FROM complete_lines
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY run_date DESC, source_file DESC) = 1
)
SELECT * FROM dwh_order_items ANTI JOIN batch USING (id)
UNION ALL SELECT * FROM batch
