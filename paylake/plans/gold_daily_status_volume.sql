SELECT d.calendar_date, s.status_label, count(*) AS transactions,
       count_if(f.is_suspicious) AS alerts, CAST(sum(f.amount) AS DECIMAL(25, 2)) AS volume
FROM fact f
JOIN dim_date d ON f.date_key = d.date_key
JOIN dim_status s ON f.status_key = s.status_key
GROUP BY d.calendar_date, s.status_label
