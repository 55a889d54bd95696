-- Lines per order, rounded half up in whole numbers.
SELECT ((20 * count(*) // nullif(count(DISTINCT order_id), 0) + 1) // 2) / 10 AS avg_items_per_order
FROM dwh_order_items
