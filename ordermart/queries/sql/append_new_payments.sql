-- with: normalize_payments
FROM fact_payments
UNION ALL
SELECT *, TIMESTAMPTZ '2025-02-08 00:00:00Z'
FROM normalize_payments ANTI JOIN fact_payments USING (payment_id)
