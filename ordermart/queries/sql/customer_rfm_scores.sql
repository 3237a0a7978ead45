-- with: naira_records
WITH measures AS (
    SELECT customer_id, (max(max(day)) OVER () - max(day))::INT AS recency_days,
           count(*) AS order_count, coalesce(sum(amount_ngn), 0)::DOUBLE AS spend_ngn
    FROM naira_records
    WHERE is_order AND customer_id IS NOT NULL AND day IS NOT NULL
    GROUP BY customer_id
)
SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // count(*) OVER ())::INT AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY spend_ngn) - 1) // count(*) OVER ())::INT AS spend_score
FROM measures
