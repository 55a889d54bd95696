-- Recency, frequency, spend and favourite department.
WITH bought AS (
    SELECT o.user_id, department, count(*) AS lines
    FROM dwh_orders o
    JOIN dwh_order_items USING (order_id)
    LEFT JOIN dwh_products USING (product_id)
    GROUP BY ALL
)
SELECT user_id, min(date) AS first_date, max(date) AS last_date,
    ((SELECT max(date) FROM dwh_orders) - max(date))::INT AS recency_days,
    count(*) AS order_count, coalesce(sum(total_amount), 0) AS total_spent,
    (SELECT coalesce(sum(lines), 0)::BIGINT FROM bought WHERE user_id = o.user_id) AS line_count,
    (
        SELECT first(department ORDER BY lines DESC, department) FROM bought
        WHERE user_id = o.user_id AND department IS NOT NULL
    ) AS favourite_department
FROM stored_orders o
GROUP BY user_id
