-- with: readings
WITH RECURSIVE links AS (
    SELECT 'c:' || customer_id AS one, 'e:' || email AS other FROM readings
    UNION SELECT 'e:' || email, 'c:' || customer_id FROM readings
), reach AS (
    SELECT one AS identifier, one AS reached FROM links WHERE one IS NOT NULL
    UNION SELECT identifier, other FROM reach JOIN links ON reached = one WHERE other IS NOT NULL
)
SELECT identifier, min(reached) AS identity_id, count(*) AS identity_size FROM reach GROUP BY ALL
