SELECT transaction_id, count(DISTINCT event_id) AS events,
       count(DISTINCT customer.customer_id) AS customers,
       min(batch_date) AS first_batch, max(batch_date) AS last_batch
FROM raw_transactions WHERE transaction_id IS NOT NULL
GROUP BY transaction_id HAVING count(DISTINCT event_id) > 1
