SELECT customer_id, CAST(event_ts AS DATE) AS event_date, count(*) AS transactions,
       CAST(sum(amount) AS DECIMAL(25, 2)) AS volume, CAST(sum(fee) AS DECIMAL(25, 2)) AS fees,
       count_if(is_suspicious) AS alerts
FROM silver WHERE customer_id IS NOT NULL AND event_ts IS NOT NULL
GROUP BY customer_id, event_date
