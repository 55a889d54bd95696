-- One record per order with its products and departments.
SELECT order_id, o.user_id, o.date, total_amount,
    coalesce(
        list(product_id ORDER BY add_to_cart_order NULLS LAST, id) FILTER (id IS NOT NULL), []
    ) AS product_ids,
    list_sort(list_distinct(list(department))) AS departments,
    count(*) FILTER (reordered = 1) AS reordered_lines
FROM stored_orders o
LEFT JOIN dwh_order_items USING (order_id)
LEFT JOIN dwh_products USING (product_id)
GROUP BY ALL
