SELECT CAST(event_ts AS DATE) AS event_date, transaction_type, count(*) AS transactions,
       count_if(is_suspicious) AS alerts,
       coalesce(CAST(count_if(is_suspicious) AS DOUBLE) * 100.0 / nullif(CAST(count(*) AS DOUBLE), 0), 0.0) AS alert_pct
FROM silver WHERE event_ts IS NOT NULL
GROUP BY event_date, transaction_type
