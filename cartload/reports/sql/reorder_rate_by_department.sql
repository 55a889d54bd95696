-- Percent of repeat purchases per department, rounded half up in whole numbers.
SELECT department,
    sign(sum(reordered)) * ((2000 * abs(sum(reordered)) // count(reordered) + 1) // 2) / 10
        AS reorder_pct
FROM dwh_order_items JOIN dwh_products USING (product_id)
GROUP BY department
ORDER BY reorder_pct DESC NULLS LAST, department NULLS LAST
