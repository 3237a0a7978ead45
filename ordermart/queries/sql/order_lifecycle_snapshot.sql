-- with: stored_records
WITH milestones AS (
    SELECT order_id, min(attempted_at) FILTER (status = 'success') AS paid_at,
           min(dispatched_at) AS dispatched_at, min(delivered_at) AS delivered_at,
           min(refunded_at) AS refunded_at
    FROM stored_records
    GROUP BY ALL
)
SELECT order_id, vendor_id, created_at, paid_at, dispatched_at, delivered_at, refunded_at,
       CASE WHEN refunded_at IS NOT NULL THEN 'refunded'
            WHEN delivered_at IS NOT NULL THEN 'delivered'
            WHEN dispatched_at IS NOT NULL THEN 'dispatched'
            WHEN paid_at IS NOT NULL THEN 'paid'
            ELSE 'created' END AS stage,
       (epoch_us(delivered_at) - epoch_us(created_at)) / 3.6e9 AS hours_to_delivery
FROM fact_orders JOIN milestones USING (order_id)
