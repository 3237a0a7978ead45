-- with: judged_lines
SELECT line_id, feed_date, verdict AS reason, line_text
FROM judged_lines
WHERE verdict NOT IN ('accepted', 'blank')
