SELECT u.cohort_month, count(DISTINCT f.customer_id) AS active_customers,
       CAST(sum(f.amount) AS DECIMAL(25, 2)) AS volume
FROM fact f JOIN dim_users u ON f.customer_id = u.customer_id
GROUP BY u.cohort_month
ORDER BY u.cohort_month ASC NULLS LAST
