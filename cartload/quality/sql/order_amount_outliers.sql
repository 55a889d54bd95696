-- Orders above ten times their customer's median.
SELECT order_id, user_id, total_amount,
    median(total_amount) OVER customer AS median_amount,
    total_amount / median_amount AS ratio
FROM stored_orders
WINDOW customer AS (PARTITION BY user_id)
QUALIFY count(total_amount) OVER customer >= 5
    AND median_amount > 0 AND total_amount > 10 * median_amount
