-- Lines that came before a parent, and the run by which both parents are known.
WITH dated AS (
    SELECT run_date, source_file, id, order_id, product_id,
        if(order_id IN (SELECT order_id FROM dwh_orders), run_date, (
            SELECT min(o.run_date) FROM screened_orders o
            WHERE o.order_id = l.order_id AND o._rejection_reason IS NULL
        )) AS order_since,
        if(product_id IN (SELECT product_id FROM dwh_products), run_date, (
            SELECT min(p.run_date) FROM screened_products p
            WHERE p.product_id = l.product_id AND p._rejection_reason IS NULL
        )) AS product_since
    FROM complete_lines l
)
SELECT * EXCLUDE (order_since, product_since),
    if(order_since <= run_date, 'orphan_product_id', 'orphan_order_id') AS _rejection_reason,
    CASE WHEN order_since IS NOT NULL AND product_since IS NOT NULL
        THEN greatest(order_since, product_since) END AS recovered_on
FROM dated
WHERE (order_since <= run_date AND product_since <= run_date) IS NOT TRUE
