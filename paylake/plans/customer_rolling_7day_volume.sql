SELECT customer_id, event_date,
       CAST(sum(vol) OVER w AS DECIMAL(25, 2)) AS volume_7d,
       CAST(sum(n) OVER w AS BIGINT) AS transactions_7d
FROM (
    SELECT customer_id, CAST(event_ts AS DATE) AS event_date, sum(amount) AS vol, count(*) AS n
    FROM silver WHERE customer_id IS NOT NULL AND event_ts IS NOT NULL
    GROUP BY customer_id, event_date
)
WINDOW w AS (PARTITION BY customer_id ORDER BY event_date
             RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)
