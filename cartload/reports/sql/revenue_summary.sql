-- Orders, revenue and mean amount. The mean is rounded in whole numbers of 10^-12.
SELECT order_count,
    round(total, 2)::DOUBLE AS total_revenue,
    sign(total) * (
        (replace(abs(total)::VARCHAR, '.', '')::HUGEINT + priced * 5000000000)
        // (priced * 10000000000)
    ) / 100 AS avg_order_value
FROM (
    SELECT count(*) AS order_count, nullif(count(total_amount), 0)::HUGEINT AS priced,
        sum(total_amount::VARCHAR::DECIMAL(38, 12)) AS total
    FROM stored_orders
)
