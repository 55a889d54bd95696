-- Daily figures counted in full before and after the load.
SELECT date,
    count(*) FILTER (NOT loaded) AS orders_before,
    count(*) FILTER (loaded) AS orders_after,
    coalesce(sum(total_amount) FILTER (NOT loaded), 0) AS revenue_before,
    coalesce(sum(total_amount) FILTER (loaded), 0) AS revenue_after
FROM (SELECT *, false AS loaded FROM stored_orders UNION ALL SELECT *, true FROM loaded_orders)
GROUP BY date
