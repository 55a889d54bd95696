-- Orders whose reported gap is not the gap to the customer's previous order.
WITH actual AS (
    SELECT order_id, user_id, lag(order_id) OVER timeline AS prior_order_id,
        (date - lag(date) OVER timeline)::INT AS actual_days
    FROM dwh_orders
    WINDOW timeline AS (PARTITION BY user_id ORDER BY date, order_timestamp NULLS LAST, order_id)
),
reported AS (
    SELECT order_id, days_since_prior_order AS reported_days
    FROM dwh_order_items
    WHERE days_since_prior_order IS NOT NULL
    GROUP BY order_id, days_since_prior_order
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY count(*) DESC, reported_days) = 1
)
SELECT * FROM actual JOIN reported USING (order_id) WHERE actual_days <> reported_days
