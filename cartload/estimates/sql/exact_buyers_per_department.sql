-- Lines and distinct buyers per month and department.
SELECT date_trunc('month', date)::DATE AS month, department,
    count(*) AS line_count, count(DISTINCT user_id) AS buyers
FROM dwh_order_items JOIN dwh_products USING (product_id)
WHERE user_id IS NOT NULL AND date IS NOT NULL
GROUP BY ALL
