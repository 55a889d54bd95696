-- Departments ranked within the month of booking.
SELECT *,
    items_sold / sum(items_sold) OVER (PARTITION BY month) AS item_share,
    (rank() OVER (PARTITION BY month ORDER BY items_sold DESC))::INT AS sales_rank
FROM (
    SELECT date_trunc('month', o.date)::DATE AS month, department,
        count(*) AS items_sold, count(DISTINCT order_id) AS order_count
    FROM dwh_order_items JOIN dwh_orders o USING (order_id) JOIN dwh_products USING (product_id)
    GROUP BY ALL
)
