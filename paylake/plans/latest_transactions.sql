SELECT event_ts, amount, is_suspicious, transaction_type, event_id
FROM (
SELECT * FROM fact
ORDER BY event_ts DESC NULLS LAST, event_id DESC NULLS LAST, is_suspicious DESC NULLS LAST
LIMIT 25000
)
