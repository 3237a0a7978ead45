-- with: stored_records, last_records
-- The facts after the whole log has been loaded into them.
SELECT kept.* REPLACE (if(new.entity = 'order', new.amount, kept.amount) AS amount)
FROM stored_records AS kept LEFT JOIN last_records AS new USING (entity, record_id)
UNION ALL BY NAME FROM last_records ANTI JOIN stored_records USING (entity, record_id)
