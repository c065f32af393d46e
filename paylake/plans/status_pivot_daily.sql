SELECT CAST(event_ts AS DATE) AS event_date,
       count_if(status = 'pending') AS pending, count_if(status = 'approved') AS approved,
       count_if(status = 'denied') AS denied, count_if(status = 'refunded') AS refunded,
       count_if(status IS NULL OR status NOT IN ('pending', 'approved', 'denied', 'refunded')) AS other
FROM silver WHERE event_ts IS NOT NULL
GROUP BY event_date
