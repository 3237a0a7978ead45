-- with: readings
SELECT customer_id, min(created_at) AS first_order_date, arg_max(email, event_no) AS email,
       count(DISTINCT email) AS email_count
FROM (FROM fact_orders UNION ALL BY NAME FROM readings)
WHERE customer_id IS NOT NULL
GROUP BY ALL
