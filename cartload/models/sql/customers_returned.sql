-- Whether each customer from before April 2025 ordered in that month.
SELECT user_id, bool_or(date BETWEEN DATE '2025-04-01' AND DATE '2025-04-30') AS returned
FROM dwh_orders
GROUP BY user_id
HAVING min(date) < DATE '2025-04-01'
