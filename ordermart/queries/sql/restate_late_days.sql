-- with: latest_staged, corrected_records as summarised, summary_of_records
WITH touching AS (
    FROM latest_staged UNION ALL FROM fact_orders SEMI JOIN latest_staged USING (order_id)
)
SELECT *, EXISTS (FROM touching WHERE (created_at AT TIME ZONE 'UTC')::DATE = report_date) AS restated
FROM summary_of_records
