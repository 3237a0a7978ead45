WITH placed AS (
    SELECT customer_id, date_trunc('month', created_at AT TIME ZONE 'UTC')::DATE AS order_month,
           min(order_month) OVER (PARTITION BY customer_id) AS cohort_month
    FROM fact_orders
    WHERE customer_id IS NOT NULL AND created_at IS NOT NULL
), cohorts AS (
    SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM placed GROUP BY ALL
)
SELECT cohort_month, date_diff('month', cohort_month, order_month)::INT AS months_since,
       count(DISTINCT customer_id) AS active_customers, count(*) AS order_count, cohort_size,
       active_customers / cohort_size AS retention
FROM placed JOIN cohorts USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
