-- All amounts of each month in ascending order.
SELECT date_trunc('month', date)::DATE AS month, list_sort(list(total_amount)) AS amounts
FROM stored_orders
WHERE total_amount IS NOT NULL
GROUP BY ALL
