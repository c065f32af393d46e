SELECT strftime(event_ts, '%Y-%m') AS event_month, transaction_type,
       CAST(sum(fee) AS DECIMAL(25, 2)) AS fee_total, count(*) AS transactions,
       CAST(sum(amount) AS DECIMAL(25, 2)) AS volume
FROM silver WHERE event_ts IS NOT NULL
GROUP BY event_month, transaction_type
