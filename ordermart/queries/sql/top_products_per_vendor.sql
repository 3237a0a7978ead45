-- with: order_line_items
WITH sales AS (
    SELECT vendor_id, sku, sum(line_amount::DECIMAL(27, 2))::DOUBLE AS revenue,
           sum(quantity) AS units, count(DISTINCT order_id) AS order_count
    FROM order_line_items
    WHERE vendor_id IS NOT NULL AND sku IS NOT NULL AND line_amount IS NOT NULL
    GROUP BY ALL
)
SELECT vendor_id, (row_number() OVER (PARTITION BY vendor_id ORDER BY revenue DESC, sku))::INT AS rank_no,
       sku, revenue, units, order_count
FROM sales
QUALIFY rank_no <= 10
