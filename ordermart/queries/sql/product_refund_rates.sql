-- with: order_line_items, last_records, readings
WITH sold AS (
    FROM order_line_items WHERE sku IS NOT NULL AND quantity IS NOT NULL
), refunded AS (
    SELECT refund.order_id, item.sku, item.quantity
    FROM last_records AS refund JOIN readings AS item USING (row_no, entity)
    WHERE entity = 'refund' AND item.sku IS NOT NULL AND item.quantity IS NOT NULL
), units AS (
    SELECT sku, quantity AS sold, 0 AS refunded, 0 AS unmatched FROM sold
    UNION ALL SELECT sku, 0, quantity, 0 FROM refunded
    UNION ALL SELECT sku, 0, 0, quantity FROM refunded ANTI JOIN sold USING (order_id, sku)
)
SELECT sku, sum(sold) AS units_sold, sum(refunded) AS units_refunded,
       sum(unmatched) AS unmatched_units,
       (units_refunded - unmatched_units) / nullif(units_sold, 0) AS refund_rate
FROM units
GROUP BY sku
