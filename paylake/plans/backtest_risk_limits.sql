WITH frauds AS (
    SELECT DISTINCT event_id FROM fraud_cases WHERE lower(outcome) = 'fraud' AND event_id IS NOT NULL
), limits AS (
    SELECT v, s, c FROM (VALUES (2), (3), (5)) a(v), (VALUES (2), (3), (5)) b(s), (VALUES (5000), (10000), (20000)) d(c)
), events AS (
    SELECT v, s, c, event_id, event_id IN (SELECT event_id FROM frauds) AS fraud,
           bool_or(coalesce(velocity_count > v, false) OR coalesce(amount > coalesce(prior_avg_amount, amount) * s, false)
                   OR coalesce(amount > c, false)) AS flagged
    FROM silver, limits GROUP BY v, s, c, event_id
)
SELECT v AS velocity_limit, s AS spike_factor, c AS ceiling, count(*) FILTER (WHERE flagged) AS flagged_events,
       count(*) FILTER (WHERE flagged AND fraud) AS caught_events, count(*) FILTER (WHERE fraud AND NOT flagged) AS missed_events
FROM events GROUP BY v, s, c
