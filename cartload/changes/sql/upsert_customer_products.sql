-- Each customer's latest line per product, where any delivered line beats a stored one.
SELECT user_id, product_id, date AS last_date, id AS last_line_id
FROM (
    SELECT id, user_id, product_id, date, false AS delivered FROM dwh_order_items
    UNION ALL SELECT id, user_id, product_id, date, true FROM typed_lines
)
WHERE id IS NOT NULL AND user_id IS NOT NULL AND product_id IS NOT NULL AND date IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY user_id, product_id ORDER BY delivered DESC, date DESC, id DESC
) = 1
