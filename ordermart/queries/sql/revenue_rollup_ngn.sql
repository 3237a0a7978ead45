-- with: naira_records
SELECT grain,
       CASE grain WHEN 'quarter' THEN date_trunc('quarter', day) WHEN 'total' THEN NULL
                  ELSE date_trunc('month', day) END::DATE AS period_start,
       if(grain = 'vendor_month', vendor_id, NULL) AS vendor_id,
       count(*) FILTER (is_order) AS order_count, count(*) FILTER (NOT is_order) AS refund_count,
       coalesce(sum(amount_ngn) FILTER (is_order), 0)::DOUBLE AS gross_ngn,
       coalesce(sum(amount_ngn) FILTER (NOT is_order), 0)::DOUBLE AS refunds_ngn,
       coalesce(sum(if(is_order, amount_ngn, -amount_ngn)), 0)::DOUBLE AS net_ngn,
       count(*) - count(amount_ngn) AS unconverted_count
FROM (SELECT *, unnest(['vendor_month', 'month', 'quarter', 'total']) AS grain FROM naira_records)
WHERE day IS NOT NULL
GROUP BY 1, 2, 3
