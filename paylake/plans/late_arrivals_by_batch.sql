SELECT batch_date, count(*) AS rows,
       count_if(d < batch_date) AS late_rows,
       CAST(max(CASE WHEN d < batch_date THEN date_diff('day', d, batch_date) END) AS INTEGER) AS max_days_late,
       count_if(d > batch_date) AS after_batch_rows,
       count_if(d IS NULL) AS unreadable_time_rows
FROM (SELECT batch_date, CAST(event_ts AS DATE) AS d FROM typed)
GROUP BY batch_date
