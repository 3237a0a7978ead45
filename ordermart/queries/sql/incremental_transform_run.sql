-- with: stored_records, record_versions
WITH batches AS (
    SELECT *, if(ingested_at <= TIMESTAMPTZ '2025-01-15 00:00:00Z', 1, 2) AS run_no
    FROM record_versions
    QUALIFY row_number() OVER (PARTITION BY run_no, entity, record_id ORDER BY event_no DESC) = 1
), inserted AS (
    FROM (SELECT *, 0 AS run_no FROM stored_records UNION ALL BY NAME FROM batches)
    QUALIFY run_no = min(run_no) OVER (PARTITION BY entity, record_id)
), updates AS (
    FROM batches WHERE entity = 'order' QUALIFY run_no = max(run_no) OVER (PARTITION BY record_id)
)
SELECT entity, record_id, old.order_id, old.vendor_id,
       if(new.run_no IS NULL, old.status, new.status) AS status,
       if(new.run_no IS NULL, old.amount, new.amount) AS amount,
       coalesce(old.created_at, old.attempted_at, old.refunded_at, old.dispatched_at) AS business_time
FROM inserted AS old LEFT JOIN updates AS new USING (entity, record_id)
