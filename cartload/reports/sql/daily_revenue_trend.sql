-- Daily figures with a seven-day mean and a month-to-date total.
SELECT *,
    sum(revenue) OVER (ORDER BY date RANGE INTERVAL 6 DAYS PRECEDING) / 7 AS revenue_7d_avg,
    sum(revenue) OVER (PARTITION BY last_day(date) ORDER BY date) AS revenue_month_to_date
FROM (
    SELECT date, count(*) AS order_count, count(DISTINCT user_id) AS customer_count,
        coalesce(sum(total_amount), 0) AS revenue
    FROM stored_orders
    GROUP BY date
)
