-- Lines per department.
SELECT department, count(*) AS items_sold
FROM dwh_order_items JOIN dwh_products USING (product_id)
GROUP BY department
ORDER BY items_sold DESC, department NULLS LAST
