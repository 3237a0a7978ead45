-- with: first_writes
SELECT event_id, vendor, event_type, payload,
       (row_number() OVER (stratum ORDER BY sha256(event_id)))::INT AS draw_no,
       count(*) OVER stratum AS stratum_size, stratum_size / least(stratum_size, 20) AS weight
FROM first_writes
WINDOW stratum AS (PARTITION BY vendor, event_type)
QUALIFY draw_no <= 20
