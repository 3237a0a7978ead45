-- with: readings
-- Each event as a version of a record.
WITH histories AS (
    SELECT row_no, entity,
           max(status) FILTER (element_no = list_length) AS last_status,
           arg_min({'sent': sent_time, 'at': status_at}, element_no)
               FILTER (status = 'picked_up') AS picked_up,
           arg_min_null(status_at, element_no) FILTER (status = 'created') AS first_created,
           arg_min_null(status_at, element_no) FILTER (status = 'delivered') AS first_delivered
    FROM readings
    WHERE shape = 'entry'
    GROUP BY ALL
)
SELECT readings.* REPLACE (
           if(has_history, last_status, status) AS status,
           if(has_history, if(picked_up.sent IS NULL, first_created, picked_up['at']), dispatched_at)
               AS dispatched_at,
           if(has_history, first_delivered, delivered_at) AS delivered_at),
       CASE entity WHEN 'order' THEN order_id
                   WHEN 'payment' THEN payment_id
                   WHEN 'shipment' THEN shipment_id
                   WHEN 'refund' THEN coalesce(refund_id, md5(order_id || sent_time), event_id)
       END AS record_id
FROM (SELECT *, entity = 'shipment' AND list_length IS NOT NULL AS has_history FROM readings)
    AS readings
LEFT JOIN histories USING (row_no, entity)
WHERE element_no = 0 AND record_id IS NOT NULL
