-- Products without lines, and whether a twin has some.
SELECT product_id, department, product_name,
    EXISTS (
        SELECT 1 FROM dwh_products twin SEMI JOIN dwh_order_items USING (product_id)
        WHERE twin.product_name = p.product_name
            AND twin.department IS NOT DISTINCT FROM p.department
    ) AS sold_under_other_id
FROM dwh_products p ANTI JOIN dwh_order_items USING (product_id)
