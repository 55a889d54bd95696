-- The ten most ordered names.
SELECT product_name, department, count(*) AS times_ordered
FROM dwh_order_items JOIN dwh_products USING (product_id)
GROUP BY product_name, department
ORDER BY times_ordered DESC, product_name, department NULLS LAST
LIMIT 10
