-- with: order_line_items
SELECT DISTINCT order_id, sku FROM order_line_items WHERE sku IS NOT NULL
