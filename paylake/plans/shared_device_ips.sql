SELECT device_info.ip_address AS ip_address, count(DISTINCT customer.customer_id) AS customers,
       count(*) AS transactions, min(batch_date) AS first_batch, max(batch_date) AS last_batch
FROM raw_transactions WHERE device_info.ip_address IS NOT NULL
GROUP BY device_info.ip_address HAVING count(DISTINCT customer.customer_id) >= 3
