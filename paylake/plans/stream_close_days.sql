WITH days AS (
    SELECT CAST(event_ts AS DATE) AS event_date, amount,
           coalesce(date_diff('day', CAST(event_ts AS DATE), batch_date) > 2, true) AS late
    FROM typed
)
SELECT event_date, count(*) FILTER (WHERE NOT late) AS transactions,
       CAST(sum(amount) FILTER (WHERE NOT late) AS DECIMAL(25, 2)) AS volume,
       count(*) FILTER (WHERE late) AS late_transactions,
       CAST(sum(amount) FILTER (WHERE late) AS DECIMAL(25, 2)) AS late_volume,
       coalesce(date_diff('day', event_date, (SELECT max(batch_date) FROM raw_transactions)) > 2, false) AS is_closed
FROM days GROUP BY event_date
