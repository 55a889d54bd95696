-- Daily figures of the winning delivered orders.
SELECT date, count(*) AS order_count, coalesce(sum(total_amount), 0) AS revenue
FROM winning_orders
GROUP BY date
