-- Lines and percent of repeat purchases per department after the load.
SELECT department, count(*) AS items_sold,
    sign(sum(reordered)) * ((2000 * abs(sum(reordered)) // count(reordered) + 1) // 2) / 10
        AS reorder_pct
FROM loaded_lines JOIN loaded_products USING (product_id)
GROUP BY department
