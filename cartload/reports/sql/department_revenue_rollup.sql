-- Order amounts shared among their lines, with subtotals.
SELECT CASE grouping(month, department) WHEN 0 THEN 'department' WHEN 1 THEN 'month' ELSE 'total'
    END AS level,
    month, department, coalesce(sum(share), 0) AS revenue, count(DISTINCT order_id) AS order_count
FROM (
    SELECT order_id, date_trunc('month', o.date)::DATE AS month, department,
        total_amount / count(*) OVER (PARTITION BY order_id) AS share
    FROM stored_orders o
    LEFT JOIN dwh_order_items USING (order_id)
    LEFT JOIN dwh_products USING (product_id)
)
GROUP BY ROLLUP (month, department)
