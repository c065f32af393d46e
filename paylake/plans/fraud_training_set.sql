WITH cases AS (
    SELECT event_id, min(opened_date) AS opened, bool_or(lower(outcome) = 'fraud') AS is_fraud,
           bool_or(lower(outcome) IN ('fraud', 'legitimate')) AS ended
    FROM fraud_cases WHERE event_id IS NOT NULL GROUP BY event_id
), events AS (
    SELECT event_id, batch_date, customer_id, event_ts, amount, device_ip_address AS ip, opened, is_fraud, ended
    FROM (SELECT * FROM typed QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY batch_date) = 1)
    LEFT JOIN cases USING (event_id)
    WHERE customer_id IS NOT NULL AND event_ts IS NOT NULL
)
SELECT e.event_id, e.batch_date, e.customer_id, e.event_ts, e.amount, count(h.event_id) AS prior_events,
       CAST(sum(h.amount) AS DOUBLE) / nullif(count(h.amount), 0) AS prior_avg_amount,
       date_diff('second', max(h.event_ts), e.event_ts) AS seconds_since_last,
       CASE WHEN e.ip IS NOT NULL THEN NOT coalesce(bool_or(h.ip = e.ip), false) END AS new_ip,
       count(*) FILTER (WHERE h.opened < e.batch_date) AS prior_disputes, e.is_fraud
FROM events e
LEFT JOIN events h ON h.customer_id = e.customer_id AND h.event_ts < e.event_ts AND h.batch_date <= e.batch_date
WHERE e.ended
GROUP BY e.event_id, e.batch_date, e.customer_id, e.event_ts, e.amount, e.ip, e.is_fraud
