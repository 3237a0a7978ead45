WITH rates AS (
    SELECT vendor_id, count(*) AS payment_count, count(*) FILTER (status = 'success') AS success_count,
           ((100000 * success_count // payment_count + 5) // 10) / 100 AS success_rate_pct
    FROM fact_payments
    GROUP BY vendor_id
)
SELECT *, (row_number() OVER (ORDER BY success_rate_pct, vendor_id NULLS FIRST))::INT AS rank_no
FROM rates
