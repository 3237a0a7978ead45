-- with: readings
WITH baskets AS (
    FROM readings
    WHERE shape = 'order' AND order_id IS NOT NULL AND list_length IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY event_no) = 1
)
SELECT baskets.order_id, item.element_no::INT AS line_no, baskets.customer_id, baskets.vendor_id,
       baskets.created_at, item.sku, item.quantity, item.unit_price,
       round(item.quantity::DECIMAL(19, 6) * item.unit_price::DECIMAL(19, 6), 2)::DOUBLE AS line_amount
FROM baskets JOIN readings AS item USING (row_no, entity)
WHERE item.shape = 'line' AND item.is_object
