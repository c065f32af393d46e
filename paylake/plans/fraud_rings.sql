WITH RECURSIVE frauds AS (
    SELECT DISTINCT event_id, customer_id, device_ip_address AS ip FROM typed
    WHERE event_id IN (SELECT event_id FROM fraud_cases WHERE lower(outcome) = 'fraud')
      AND customer_id IS NOT NULL AND device_ip_address IS NOT NULL
), pairs AS (
    SELECT DISTINCT a.customer_id AS a, b.customer_id AS b FROM frauds a JOIN frauds b USING (ip)
), reach AS (
    SELECT a, b FROM pairs
    UNION
    SELECT reach.a, pairs.b FROM reach JOIN pairs ON reach.b = pairs.a
), rings AS (
    SELECT a AS customer_id, min(b) AS ring_id, count(*) AS ring_customers FROM reach GROUP BY a HAVING count(*) > 1
), addresses AS (
    SELECT ring_id, count(DISTINCT ip) AS ring_addresses FROM frauds JOIN rings USING (customer_id) GROUP BY ring_id
)
SELECT ring_id, customer_id, ring_customers, ring_addresses, count(DISTINCT event_id) AS fraud_events
FROM rings JOIN addresses USING (ring_id) JOIN frauds USING (customer_id)
GROUP BY ALL
