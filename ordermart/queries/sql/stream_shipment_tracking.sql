-- with: shipment_observations
SELECT shipment_id, last(status ORDER BY status_at, status) AS status, max(status_at) AS status_at,
       coalesce(min(status_at) FILTER (status = 'picked_up'),
                min(status_at) FILTER (status = 'created')) AS dispatched_at,
       min(status_at) FILTER (status = 'delivered') AS delivered_at
FROM shipment_observations
GROUP BY ALL
