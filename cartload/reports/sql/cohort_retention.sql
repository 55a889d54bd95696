-- Active customers by first week and weeks since.
WITH weeks AS (SELECT user_id, date_trunc('week', date)::DATE AS week FROM dwh_orders),
cohorts AS (
    SELECT user_id, min(week) AS cohort_week, count(*) OVER (PARTITION BY min(week)) AS cohort_size
    FROM weeks
    GROUP BY user_id
)
SELECT cohort_week, ((week - cohort_week) // 7)::INT AS week_offset,
    count(DISTINCT user_id) AS active_customers, cohort_size,
    active_customers / cohort_size AS retention
FROM weeks JOIN cohorts USING (user_id)
GROUP BY cohort_week, week, cohort_size
