-- Lines with their product.
SELECT * FROM dwh_order_items JOIN dwh_products USING (product_id)
