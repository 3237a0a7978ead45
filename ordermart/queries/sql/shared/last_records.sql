-- with: record_versions
FROM record_versions
QUALIFY row_number() OVER (PARTITION BY entity, record_id ORDER BY event_no DESC) = 1
