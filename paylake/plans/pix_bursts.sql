-- Runs of a customer's pix transfers at most 600 s apart, of two or more.
WITH pix AS (
    SELECT customer_id, event_ts, event_id, batch_date, amount,
           CAST(epoch(event_ts) AS BIGINT) AS sec
    FROM typed
    WHERE customer_id IS NOT NULL AND event_ts IS NOT NULL AND transaction_type = 'pix'
),
flagged AS (
    SELECT *, CASE WHEN lag(sec) OVER w IS NULL OR sec - lag(sec) OVER w > 600 THEN 1 ELSE 0 END AS starts
    FROM pix
    WINDOW w AS (PARTITION BY customer_id ORDER BY sec, event_id, batch_date)
),
numbered AS (
    SELECT *, sum(starts) OVER (PARTITION BY customer_id ORDER BY sec, event_id, batch_date
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS burst
    FROM flagged
)
SELECT customer_id, min(event_ts) AS burst_start, max(event_ts) AS burst_end,
       CAST(epoch(max(event_ts)) - epoch(min(event_ts)) AS BIGINT) AS span_seconds,
       count(*) AS transfers, CAST(sum(amount) AS DECIMAL(25, 2)) AS volume
FROM numbered
GROUP BY customer_id, burst
HAVING count(*) >= 2
