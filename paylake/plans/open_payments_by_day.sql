WITH delivered AS (
    SELECT DISTINCT event_id, batch_date, status, amount FROM typed
), days AS (
    SELECT batch_date AS day, lag(batch_date) OVER (ORDER BY batch_date) AS day_before FROM (SELECT DISTINCT batch_date FROM typed)
), states AS (
    SELECT day, event_id, arg_max(coalesce(status, ''), batch_date) AS status, arg_max({'a': amount}, batch_date).a AS amount,
           min(batch_date) AS first_day
    FROM days JOIN delivered ON batch_date <= day GROUP BY day, event_id
), pending AS (
    SELECT * FROM states WHERE status = 'pending'
)
SELECT d.day AS batch_date, count(p.event_id) AS open_events, CAST(sum(p.amount) AS DECIMAL(25, 2)) AS open_amount,
       count(p.event_id) FILTER (WHERE b.event_id IS NULL) AS opened,
       (SELECT count(*) FROM pending x WHERE x.day = d.day_before
        AND NOT EXISTS (SELECT 1 FROM pending y WHERE y.day = d.day AND y.event_id = x.event_id)) AS settled,
       count(p.event_id) FILTER (WHERE d.day - p.first_day > 30) AS overdue
FROM days d LEFT JOIN pending p ON p.day = d.day LEFT JOIN pending b ON b.day = d.day_before AND b.event_id = p.event_id
GROUP BY d.day, d.day_before
