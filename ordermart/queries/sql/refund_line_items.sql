-- with: last_records, readings
SELECT record_id AS refund_id, refund.order_id, item.element_no::INT AS line_no, item.sku,
       item.quantity, item.unit_price
FROM last_records AS refund JOIN readings AS item USING (row_no, entity)
WHERE entity = 'refund' AND item.shape = 'line' AND item.is_object
