-- Winning orders that are new or differ from the stored ones.
SELECT w.*,
    CASE WHEN s.order_id IS NULL THEN 'insert' WHEN w.date <> s.date THEN 'move' ELSE 'update'
    END AS action,
    if(s.order_id IS NULL, [],
        if(w.order_num IS DISTINCT FROM s.order_num, ['order_num'], [])
        || if(w.user_id IS DISTINCT FROM s.user_id, ['user_id'], [])
        || if(w.order_timestamp IS DISTINCT FROM s.order_timestamp, ['order_timestamp'], [])
        || if(w.total_amount IS DISTINCT FROM s.total_amount, ['total_amount'], [])
        || if(w.date IS DISTINCT FROM s.date, ['date'], [])
    ) AS changed_columns,
    s.date AS old_date,
    s.total_amount AS old_total_amount
FROM winning_orders w LEFT JOIN stored_orders s ON s.order_id = w.order_id
WHERE action = 'insert' OR len(changed_columns) > 0
