-- with: reloaded_records as summarised, summary_of_records
FROM summary_of_records
