WITH active AS (
    SELECT DISTINCT customer_id, date_trunc('month', event_ts) AS month FROM typed WHERE customer_id IS NOT NULL AND event_ts IS NOT NULL
), calendar AS (
    SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS month FROM active
), counts AS (
    SELECT c.month,
           (SELECT count(*) FROM active a WHERE a.month = c.month) AS n,
           (SELECT count(*) FROM active a WHERE a.month = c.month AND customer_id NOT IN
               (SELECT customer_id FROM active WHERE month < c.month)) AS fresh,
           (SELECT count(*) FROM active a WHERE a.month = c.month AND customer_id IN
               (SELECT customer_id FROM active WHERE month = c.month - INTERVAL 1 MONTH)) AS retained,
           (SELECT count(*) FROM active a WHERE a.month = c.month - INTERVAL 1 MONTH AND customer_id NOT IN
               (SELECT customer_id FROM active WHERE month = c.month)) AS lost,
           (SELECT count(*) FROM active a WHERE a.month = c.month - INTERVAL 1 MONTH) AS base
    FROM calendar c
)
SELECT strftime(month, '%Y-%m') AS month, n AS active_customers, fresh AS new_customers, retained AS retained_customers,
       n - fresh - retained AS returned_customers, lost AS lost_customers, lost / nullif(base, 0) AS churn_rate
FROM counts
