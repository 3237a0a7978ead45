-- with: latest_staged
FROM fact_orders ANTI JOIN latest_staged USING (order_id)
UNION ALL FROM latest_staged ANTI JOIN fact_orders USING (order_id)
UNION ALL
SELECT order_id, old.customer_id, old.vendor_id, new.status, new.gross_amount, old.currency,
       old.created_at, new.updated_at, new._ingested_at
FROM fact_orders AS old JOIN latest_staged AS new USING (order_id)
