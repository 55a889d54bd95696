-- Pairs of products in three or more baskets.
WITH members AS (
    SELECT order_id, product_id, count(*) OVER (PARTITION BY product_id) AS baskets
    FROM (SELECT DISTINCT order_id, product_id FROM dwh_order_items)
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS pair_orders,
    a.baskets AS orders_a, b.baskets AS orders_b,
    pair_orders / orders_a AS confidence_ab, pair_orders / orders_b AS confidence_ba,
    pair_orders * (SELECT count(DISTINCT order_id) FROM members) / (orders_a * orders_b) AS lift
FROM members a JOIN members b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY product_a, product_b, orders_a, orders_b
HAVING pair_orders >= 3
