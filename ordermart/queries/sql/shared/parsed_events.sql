-- with: logged_events
SELECT row_number() OVER () AS row_no, *,
       CASE WHEN json_valid(payload) AND regexp_matches(payload, '^\s*\{') THEN payload END AS doc
FROM logged_events
