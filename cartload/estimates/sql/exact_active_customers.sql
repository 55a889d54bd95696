-- Distinct customers of each day and of the 28 days up to it.
SELECT date, count(*) AS order_count, count(DISTINCT user_id) AS active_1d,
    (SELECT count(DISTINCT user_id) FROM dwh_orders WHERE date BETWEEN o.date - 27 AND o.date)
        AS active_28d
FROM dwh_orders o
GROUP BY date
