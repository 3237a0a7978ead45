-- with: last_records, stored_records
WITH current_records AS (
    FROM stored_records
    QUALIFY row_number() OVER (PARTITION BY entity, record_id ORDER BY _ingested_at DESC) = 1
), compared AS (
    SELECT entity, record_id, old._ingested_at IS NOT NULL AS is_stored, list_sort([
        if(coalesce(abs(new.amount - if(isnan(old.amount), NULL, old.amount)) >= 0.005,
                    new.amount IS DISTINCT FROM if(isnan(old.amount), NULL, old.amount)),
           if(entity = 'order', 'gross_amount', 'amount'), NULL),
        if(new.attempted_at IS DISTINCT FROM old.attempted_at, 'attempted_at', NULL),
        if(new.carrier IS DISTINCT FROM old.carrier, 'carrier', NULL),
        if(new.created_at IS DISTINCT FROM old.created_at, 'created_at', NULL),
        if(new.currency IS DISTINCT FROM old.currency, 'currency', NULL),
        if(new.customer_id IS DISTINCT FROM old.customer_id, 'customer_id', NULL),
        if(new.delivered_at IS DISTINCT FROM old.delivered_at, 'delivered_at', NULL),
        if(new.dispatched_at IS DISTINCT FROM old.dispatched_at, 'dispatched_at', NULL),
        if(new.order_id IS DISTINCT FROM old.order_id, 'order_id', NULL),
        if(new.payment_id IS DISTINCT FROM old.payment_id, 'payment_id', NULL),
        if(new.payment_method IS DISTINCT FROM old.payment_method, 'payment_method', NULL),
        if(new.reason IS DISTINCT FROM old.reason, 'reason', NULL),
        if(new.refunded_at IS DISTINCT FROM old.refunded_at, 'refunded_at', NULL),
        if(new.status IS DISTINCT FROM old.status, 'status', NULL),
        if(new.updated_at IS DISTINCT FROM old.updated_at, 'updated_at', NULL),
        if(new.vendor_id IS DISTINCT FROM old.vendor_id, 'vendor_id', NULL)]) AS unequal
    FROM last_records AS new LEFT JOIN current_records AS old USING (entity, record_id)
)
SELECT entity, record_id,
       CASE WHEN NOT is_stored THEN 'missing' WHEN unequal[1] IS NULL THEN 'same'
            ELSE 'differs' END AS finding,
       CASE WHEN finding = 'differs' THEN array_to_string(unequal, ',') END AS differing_columns
FROM compared
