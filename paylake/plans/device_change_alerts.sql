WITH known AS (
    SELECT * FROM typed WHERE customer_id IS NOT NULL AND event_ts IS NOT NULL AND device_os IS NOT NULL
), history AS (
    SELECT a.customer_id, a.event_ts, h.device_os, count(*) AS times
    FROM (SELECT DISTINCT customer_id, event_ts FROM known) a
    JOIN known h ON h.customer_id = a.customer_id AND h.event_ts < a.event_ts AND h.event_ts >= a.event_ts - INTERVAL 720 HOUR
    GROUP BY a.customer_id, a.event_ts, h.device_os
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY customer_id, event_ts ORDER BY times DESC, device_os) AS place FROM history
)
SELECT k.event_id, k.batch_date, k.customer_id, k.event_ts, k.device_os, u.device_os AS usual_os
FROM known k
JOIN ranked u ON u.customer_id = k.customer_id AND u.event_ts = k.event_ts AND u.place = 1
LEFT JOIN history o ON o.customer_id = k.customer_id AND o.event_ts = k.event_ts AND o.device_os = k.device_os
WHERE coalesce(o.times, 0) < u.times
