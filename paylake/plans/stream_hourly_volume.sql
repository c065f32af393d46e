SELECT date_trunc('hour', event_ts) AS window_start,
       date_trunc('hour', event_ts) + INTERVAL 1 HOUR AS window_end,
       transaction_type, count(*) AS transactions, CAST(sum(amount) AS DECIMAL(25, 2)) AS volume
FROM typed WHERE event_ts IS NOT NULL
GROUP BY window_start, window_end, transaction_type
