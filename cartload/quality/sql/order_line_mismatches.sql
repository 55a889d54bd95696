-- Orders and lines that lack or contradict each other.
SELECT order_id,
    CASE WHEN count(l.id) = 0 THEN 'no_lines' WHEN count(o.date) = 0 THEN 'no_order'
        ELSE 'mismatch' END AS issue,
    count(l.id) AS line_count,
    count(*) FILTER (l.user_id <> o.user_id) AS user_mismatches,
    count(*) FILTER (l.date <> o.date) AS date_mismatches,
    count(*) FILTER (l.order_timestamp <> o.order_timestamp) AS timestamp_mismatches
FROM dwh_orders o FULL JOIN dwh_order_items l USING (order_id)
GROUP BY order_id
HAVING issue <> 'mismatch' OR user_mismatches + date_mismatches + timestamp_mismatches > 0
