-- with: judged_lines
FROM judged_lines
WHERE verdict = 'accepted'
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY feed_date, line_id) = 1
