-- The figures that customers are segmented by.
SELECT o.user_id, count(DISTINCT order_id) AS order_count,
    (SELECT max(date) FROM dwh_orders) - max(o.date) AS recency_days,
    count(id) / order_count AS avg_basket
FROM dwh_orders o LEFT JOIN dwh_order_items USING (order_id)
GROUP BY o.user_id
