SELECT refund_id, refund.order_id, refund.vendor_id, refunded_at, updated_at AS order_updated_at,
       fact_orders.order_id IS NULL AS is_orphan,
       coalesce(refunded_at > updated_at, false) AS is_late,
       CASE WHEN is_late THEN (epoch_us(refunded_at) - epoch_us(updated_at)) // 1000000 END
           AS late_seconds
FROM fact_refunds AS refund LEFT JOIN fact_orders ON refund.order_id = fact_orders.order_id
