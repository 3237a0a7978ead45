-- with: stored_records, daily_summary_backfill
WITH activity AS (
    SELECT *, (coalesce(attempted_at, refunded_at) AT TIME ZONE 'UTC')::DATE AS report_date
    FROM stored_records
    WHERE report_date IS NOT NULL AND (entity = 'refund' OR status IN ('success', 'failed'))
)
SELECT report_date, vendor_id, count(refunded_at) AS refund_count,
       round(sum(if(entity = 'refund' AND NOT isnan(amount), amount, 0)::DECIMAL(27, 6)), 2)::DOUBLE
           AS total_refunds,
       count(*) FILTER (status = 'success') AS successful_payments,
       count(*) FILTER (status = 'failed') AS failed_payments
FROM activity ANTI JOIN daily_summary_backfill USING (report_date, vendor_id)
GROUP BY ALL
