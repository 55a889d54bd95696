-- The ten most ordered names of each department.
SELECT department,
    (row_number() OVER (PARTITION BY department ORDER BY count(*) DESC, product_name))::INT
        AS position,
    product_name, count(*) AS times_ordered, count(DISTINCT user_id) AS buyer_count
FROM dwh_order_items JOIN dwh_products USING (product_id)
GROUP BY department, product_name
QUALIFY position <= 10
