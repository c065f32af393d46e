SELECT c.customer_id, c.first_ts, c.last_ts, c.active_days, c.transactions, u.signup_date,
       CAST(date_diff('day', u.signup_date, CAST(c.first_ts AS DATE)) AS INTEGER) AS days_to_first
FROM (
    SELECT customer_id, min(event_ts) AS first_ts, max(event_ts) AS last_ts,
           count(DISTINCT CAST(event_ts AS DATE)) AS active_days, count(*) AS transactions
    FROM silver WHERE customer_id IS NOT NULL GROUP BY customer_id
) c
LEFT JOIN dim_users u ON c.customer_id = u.customer_id
WHERE c.first_ts IS NOT NULL
