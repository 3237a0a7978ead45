-- with: daily_summary_backfill
FROM daily_summary_backfill WHERE report_date = DATE '2024-10-18'
