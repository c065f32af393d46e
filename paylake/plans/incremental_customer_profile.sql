SELECT customer_id, count(*) AS transactions, count(amount) AS amount_count,
       CAST(sum(amount) AS DECIMAL(25, 2)) AS amount_sum,
       CASE WHEN count(amount) > 0 THEN CAST(CAST(CASE
           WHEN sum(amount) >= 0
           THEN (2 * CAST(sum(amount) * 100 AS HUGEINT) * 10000 + count(amount)) // (2 * count(amount))
           ELSE -((2 * CAST(-sum(amount) * 100 AS HUGEINT) * 10000 + count(amount)) // (2 * count(amount)))
       END AS DECIMAL(19, 0)) * 0.000001 AS DECIMAL(19, 6)) END AS avg_amount,
       min(batch_date) AS first_batch, max(batch_date) AS last_batch, max(event_ts) AS last_event_ts
FROM typed WHERE customer_id IS NOT NULL GROUP BY customer_id
