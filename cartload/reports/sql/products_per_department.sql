-- Products per department name.
SELECT department, count(*) AS product_count
FROM dwh_products
GROUP BY department
ORDER BY product_count DESC, department NULLS LAST
