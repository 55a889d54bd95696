-- How long each line waits for its order.
SELECT run_date, source_file, id, order_id,
    CASE WHEN gap <= 0 THEN 'on_time' WHEN gap <= 31 THEN 'waited' ELSE 'orphan' END AS status,
    (CASE WHEN gap <= 0 THEN 0 WHEN gap <= 31 THEN gap END)::INT AS wait_days
FROM (
    SELECT *, if(order_id IN (SELECT order_id FROM dwh_orders), 0, (
        SELECT min(o.run_date) FROM screened_orders o
        WHERE o.order_id = l.order_id AND o._rejection_reason IS NULL
    ) - run_date) AS gap
    FROM complete_lines l
)
