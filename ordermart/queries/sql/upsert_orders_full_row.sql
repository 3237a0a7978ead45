-- with: latest_staged
SELECT *, 'kept' AS outcome FROM fact_orders ANTI JOIN latest_staged USING (order_id)
UNION ALL SELECT *, 'inserted' FROM latest_staged ANTI JOIN fact_orders USING (order_id)
UNION ALL SELECT *, 'replaced' FROM latest_staged SEMI JOIN fact_orders USING (order_id)
