SELECT count(*) AS transactions, count_if(is_suspicious) AS alerts,
       coalesce(CAST(count_if(is_suspicious) AS DOUBLE) * 100.0
                / nullif(CAST(count(*) AS DOUBLE), 0), 0.0) AS alert_pct
FROM (
SELECT * FROM fact
ORDER BY event_ts DESC NULLS LAST, event_id DESC NULLS LAST, is_suspicious DESC NULLS LAST
LIMIT 25000
)
