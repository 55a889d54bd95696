-- Distinct lines per UTC hour and department.
SELECT to_timestamp(floor(epoch(order_timestamp) / 3600) * 3600) AS hour_start, department,
    count(DISTINCT id) AS line_count
FROM typed_lines JOIN dwh_products USING (product_id)
WHERE id IS NOT NULL AND order_id IS NOT NULL AND order_timestamp IS NOT NULL
GROUP BY ALL
