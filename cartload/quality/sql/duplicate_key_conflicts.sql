-- Orders with differing copies in one file.
SELECT run_date, source_file, order_id,
    count(*) AS copies,
    count(DISTINCT (t.order_num, t.user_id, t.order_timestamp, t.total_amount, t.date)) AS variants,
    if(count(DISTINCT [t.order_num]) > 1, ['order_num'], [])
        || if(count(DISTINCT [t.user_id]) > 1, ['user_id'], [])
        || if(count(DISTINCT [t.order_timestamp]) > 1, ['order_timestamp'], [])
        || if(count(DISTINCT [t.total_amount]) > 1, ['total_amount'], [])
        || if(count(DISTINCT [t.date]) > 1, ['date'], []) AS differing_columns,
    count(*) FILTER (
        s._rejection_reason IS NOT NULL AND t.user_id IS NOT NULL
        AND coalesce(t.total_amount, 0) >= 0 AND t.date <= DATE '2025-08-01'
    ) > 0 AS good_copy_lost
FROM typed_orders t JOIN screened_orders s USING (run_date, source_file, order_id)
GROUP BY run_date, source_file, order_id
HAVING variants > 1
