-- Each department's lines on the forecast days, and its daily mean of the four weeks before.
SELECT department, day::DATE AS date, count(*) FILTER (l.date = day) AS actual_lines,
    count(*) FILTER (DATE '2025-04-17' - l.date BETWEEN 1 AND 28) / 28 AS naive
FROM dwh_order_items l JOIN dwh_products USING (product_id),
    generate_series(DATE '2025-04-17', DATE '2025-04-30', INTERVAL 1 DAY) days(day)
GROUP BY department, day
HAVING min(l.date) < DATE '2025-04-17'
