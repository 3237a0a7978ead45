-- with: parsed_events, documents, field_values
-- One row per payload and entity (element_no 0) and per list element, with all standard fields.
WITH wide AS (
    SELECT row_no, entity, element_no,
           max(sent) FILTER (field = 'order_id') AS order_id,
           max(sent) FILTER (field = 'payment_id') AS payment_id,
           max(sent) FILTER (field = 'refund_id') AS refund_id,
           max(sent) FILTER (field = 'shipment_id') AS shipment_id,
           max(sent) FILTER (field = 'customer_id') AS customer_id,
           max(sent) FILTER (field = 'vendor_id') AS own_vendor,
           max(sent) FILTER (field = 'currency') AS currency,
           max(sent) FILTER (field = 'payment_method') AS payment_method,
           max(sent) FILTER (field = 'reason') AS reason,
           max(sent) FILTER (field = 'carrier') AS carrier,
           max(sent) FILTER (field = 'sku') AS sku,
           max(sent) FILTER (field IN ('refunded_at', 'status_at')) AS sent_time,
           max(as_status) FILTER (field = 'status') AS status,
           nullif(max(as_status) FILTER (field = 'email'), '') AS email,
           max(as_number) FILTER (field = 'amount') AS amount,
           max(as_number) FILTER (field = 'quantity') AS quantity,
           max(as_number) FILTER (field = 'unit_price') AS unit_price,
           max(as_time) FILTER (field = 'created_at') AS created_at,
           max(as_time) FILTER (field = 'updated_at') AS updated_at,
           max(as_time) FILTER (field = 'attempted_at') AS attempted_at,
           max(as_time) FILTER (field = 'refunded_at') AS refunded_at,
           max(as_time) FILTER (field = 'status_at') AS status_at,
           max(as_time) FILTER (field = 'dispatched_at') AS dispatched_at,
           max(as_time) FILTER (field = 'delivered_at') AS delivered_at,
           bool_or(ends_with(field, '_at') AND as_time IS NULL) AS bad_time,
           bool_or(field = 'amount' AND as_number IS NULL) AS bad_amount
    FROM field_values
    GROUP BY ALL
), envelopes AS (
    SELECT row_no, event_id, ingested_at, vendor, as_time AS event_at,
           dense_rank() OVER (ORDER BY as_time NULLS FIRST, ingested_at, event_id) AS event_no
    FROM parsed_events LEFT JOIN (FROM field_values WHERE entity = 'envelope') USING (row_no)
)
SELECT * EXCLUDE (doc), coalesce(own_vendor, vendor) AS vendor_id,
       (ingested_at AT TIME ZONE 'UTC')::DATE AS ingest_date,
       json_type(doc) IS NOT DISTINCT FROM 'OBJECT' AS is_object,
       is_object AND CASE entity WHEN 'payment' THEN payment_id WHEN 'shipment' THEN shipment_id
                                 ELSE order_id END IS NULL AS missing_key,
       coalesce(NOT is_object OR missing_key OR bad_time OR bad_amount, false) AS anomalous
FROM documents JOIN envelopes USING (row_no) LEFT JOIN wide USING (row_no, entity, element_no)
