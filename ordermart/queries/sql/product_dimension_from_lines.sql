-- with: order_line_items
WITH tallied AS (
    SELECT *, count(vendor_id) OVER (PARTITION BY sku, vendor_id) AS vendor_lines,
           count(unit_price) OVER (PARTITION BY sku, unit_price) AS price_lines
    FROM order_line_items
    WHERE sku IS NOT NULL
)
SELECT sku AS product_id, first(vendor_id ORDER BY vendor_lines DESC, vendor_id) AS vendor_id,
       first(unit_price ORDER BY price_lines DESC, unit_price) AS unit_price,
       count(DISTINCT order_id) AS order_count, min(created_at) AS first_sold_at,
       max(created_at) AS last_sold_at
FROM tallied
GROUP BY sku
UNION ALL
SELECT 'UNKNOWN', NULL, 0, 0, NULL, NULL WHERE 'UNKNOWN' NOT IN (SELECT sku FROM tallied)
