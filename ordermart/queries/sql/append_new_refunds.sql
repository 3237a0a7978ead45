-- with: normalize_refunds
FROM fact_refunds
UNION ALL
SELECT *, TIMESTAMPTZ '2025-02-08 00:00:00Z'
FROM normalize_refunds ANTI JOIN fact_refunds USING (refund_id)
