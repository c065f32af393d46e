SELECT customer.customer_id AS customer_id, count(*) AS transactions,
       min(batch_date) AS first_batch, max(batch_date) AS last_batch
FROM raw_transactions
WHERE customer.customer_id IS NOT NULL
  AND customer.customer_id NOT IN (SELECT customer_id FROM customer_master)
GROUP BY customer.customer_id
