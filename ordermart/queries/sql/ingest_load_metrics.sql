-- with: judged_lines, first_lines, export_records
WITH outcomes AS (
    SELECT 'feed' AS source_kind, feed_date::VARCHAR AS source_name, verdict,
           line_id IN (SELECT line_id FROM first_lines ANTI JOIN events_raw USING (event_id)) AS is_new
    FROM judged_lines
    UNION ALL SELECT 'export', file_path, verdict, is_first FROM export_records
)
SELECT source_kind, source_name, count(verdict) AS total_count,
       count(*) FILTER (verdict = 'blank') AS blank_count,
       count(*) FILTER (verdict NOT IN ('blank', 'accepted')) AS rejected_count,
       count(*) FILTER (verdict = 'accepted' AND is_new) AS inserted_count,
       count(*) FILTER (verdict = 'accepted' AND NOT is_new) AS duplicate_count
FROM outcomes
GROUP BY ALL
