-- The daily summary of the rows in `summarised`, which the including query must provide.
WITH daily AS (
    SELECT entity, vendor_id, status, if(isnan(amount), NULL, amount)::DECIMAL(27, 6) AS amount,
           (CASE entity WHEN 'order' THEN created_at WHEN 'payment' THEN attempted_at
                        WHEN 'refund' THEN refunded_at END AT TIME ZONE 'UTC')::DATE AS report_date
    FROM summarised
), placed AS (
    SELECT report_date, vendor_id, count(*) AS total_orders, sum(amount) AS gross
    FROM daily WHERE entity = 'order' AND report_date IS NOT NULL GROUP BY ALL
), refunds AS (
    SELECT report_date, vendor_id, sum(amount) AS refunded
    FROM daily WHERE entity = 'refund' GROUP BY ALL
), payments AS (
    SELECT report_date, vendor_id, count(*) FILTER (status = 'success') AS successes,
           count(*) FILTER (status = 'failed') AS failures
    FROM daily WHERE entity = 'payment' GROUP BY ALL
)
SELECT report_date, vendor_id, total_orders, round(gross, 2)::DOUBLE AS gross_revenue,
       round(coalesce(refunded, 0), 2)::DOUBLE AS total_refunds,
       round(gross - coalesce(refunded, 0), 2)::DOUBLE AS net_revenue,
       coalesce(successes, 0) AS successful_payments, coalesce(failures, 0) AS failed_payments
FROM placed
LEFT JOIN refunds USING (report_date, vendor_id)
LEFT JOIN payments USING (report_date, vendor_id)
