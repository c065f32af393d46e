WITH register AS (
    SELECT customer_id, strftime(CASE WHEN regexp_full_match(signup_date, '\d{1,2}/\d{1,2}/\d{4}') THEN CAST(try_strptime(signup_date, '%d/%m/%Y') AS DATE) END, '%Y-%m') AS cohort_month FROM customer_master
),
sizes AS (
    SELECT cohort_month, count(*) AS cohort_size FROM register
    WHERE cohort_month IS NOT NULL GROUP BY cohort_month
),
active AS (
    SELECT DISTINCT customer_id, strftime(event_ts, '%Y-%m') AS activity_month FROM silver
    WHERE customer_id IS NOT NULL AND event_ts IS NOT NULL
)
SELECT r.cohort_month, a.activity_month, s.cohort_size, count(*) AS active_customers,
       CAST(count(*) AS DOUBLE) / CAST(s.cohort_size AS DOUBLE) AS retention
FROM active a JOIN register r ON a.customer_id = r.customer_id
JOIN sizes s ON r.cohort_month = s.cohort_month
GROUP BY r.cohort_month, a.activity_month, s.cohort_size
