WITH statuses AS (
    SELECT order_id, lower(trim(status, ' ')) AS status, updated_at AS valid_from
    FROM staged_orders
    WHERE order_id IS NOT NULL AND status IS NOT NULL AND updated_at IS NOT NULL
    QUALIFY row_id = max(row_id) OVER (PARTITION BY order_id, updated_at)
), changes AS (
    FROM statuses
    QUALIFY status IS DISTINCT FROM lag(status) OVER (PARTITION BY order_id ORDER BY valid_from)
)
SELECT order_id, (row_number() OVER in_time)::INT AS version_no, status, valid_from,
       lead(valid_from) OVER in_time AS valid_to, valid_to IS NULL AS is_current
FROM changes
WINDOW in_time AS (PARTITION BY order_id ORDER BY valid_from)
