WITH rows AS (
    SELECT event_id, batch_date, customer_id, device_ip_address, event_ts
    FROM silver
    WHERE customer_id IS NOT NULL AND device_ip_address IS NOT NULL AND event_ts IS NOT NULL
),
firsts AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY customer_id, device_ip_address
                                     ORDER BY event_ts, event_id, batch_date) AS rn
        FROM rows
    ) WHERE rn = 1
)
SELECT event_id, batch_date, customer_id, device_ip_address, event_ts,
       (event_ts, event_id, batch_date) = min((event_ts, event_id, batch_date))
           OVER (PARTITION BY customer_id) AS first_of_customer
FROM firsts
