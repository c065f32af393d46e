SELECT u.cohort_month, strftime(f.event_ts, '%Y-%m') AS activity_month,
       count(DISTINCT f.customer_id) AS active_customers,
       CAST(sum(f.amount) AS DECIMAL(25, 2)) AS volume
FROM fact f JOIN dim_users u ON f.customer_id = u.customer_id
WHERE f.event_ts IS NOT NULL
GROUP BY u.cohort_month, activity_month
