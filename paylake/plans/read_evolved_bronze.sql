SELECT event_id, batch_date, customer.customer_id AS customer_id, transaction_amount,
       CASE WHEN batch_date < DATE '2026-03-01' THEN NULL ELSE channel END AS channel
FROM raw_transactions
