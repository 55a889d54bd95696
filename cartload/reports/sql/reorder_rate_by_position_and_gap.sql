-- Percent of repeat purchases by cart position and by gap.
SELECT dimension, dimension_value, count(*) AS line_count,
    sign(sum(reordered)) * ((2000 * abs(sum(reordered)) // count(reordered) + 1) // 2) / 10
        AS reorder_pct
FROM dwh_order_items
UNPIVOT INCLUDE NULLS (dimension_value FOR dimension IN (add_to_cart_order, days_since_prior_order))
GROUP BY dimension, dimension_value
