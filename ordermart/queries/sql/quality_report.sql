-- with: payment_success_ranking, paid_orders_without_payment, flag_refunds
SELECT 'events_by_type' AS check_name, event_type AS subject, count(*)::DOUBLE AS figure
FROM events_raw
GROUP BY ALL
UNION ALL
SELECT 'payment_success_rate_by_vendor', vendor_id, success_rate_pct FROM payment_success_ranking
UNION ALL SELECT 'paid_orders_without_payment', NULL, count(*) FROM paid_orders_without_payment
UNION ALL SELECT 'refunds_without_orders', NULL, count(*) FROM flag_refunds WHERE is_orphan
UNION ALL SELECT 'late_refunds', NULL, count(*) FROM flag_refunds WHERE is_late
