SELECT event_id, count(*) AS deliveries, count(DISTINCT batch_date) AS batches,
       min(batch_date) AS first_batch, max(batch_date) AS last_batch,
       count(DISTINCT status) + max(CASE WHEN status IS NULL THEN 1 ELSE 0 END) > 1 AS status_changed
FROM raw_transactions GROUP BY event_id HAVING count(*) > 1
