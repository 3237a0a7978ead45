-- with: daily_summary_from_log
FROM daily_summary_from_log
