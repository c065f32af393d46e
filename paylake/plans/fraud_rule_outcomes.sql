WITH frauds AS (
    SELECT DISTINCT event_id FROM fraud_cases WHERE lower(outcome) = 'fraud' AND event_id IS NOT NULL
), events AS (
    SELECT event_id, strftime(min(batch_date), '%Y-%m') AS month,
           max(CAST(coalesce(velocity_count > 3, false) AS INTEGER)) AS velocity,
           max(CAST(coalesce(amount > coalesce(prior_avg_amount, amount) * 3, false) AS INTEGER)) AS spike,
           max(CAST(coalesce(amount > 10000.00, false) AS INTEGER)) AS ceiling,
           max(CAST(is_suspicious AS INTEGER)) AS "any"
    FROM silver GROUP BY event_id
), flags AS (
    SELECT month, rule, hit = 1 AS hit, event_id IN (SELECT event_id FROM frauds) AS fraud
    FROM (UNPIVOT events ON velocity, spike, ceiling, "any" INTO NAME rule VALUE hit)
)
SELECT month, rule, count(*) FILTER (WHERE hit) AS flagged_events, count(*) FILTER (WHERE fraud) AS fraud_events,
       count(*) FILTER (WHERE hit AND fraud) AS caught_events,
       count(*) FILTER (WHERE hit AND fraud) / nullif(count(*) FILTER (WHERE hit), 0) AS precision,
       count(*) FILTER (WHERE hit AND fraud) / nullif(count(*) FILTER (WHERE fraud), 0) AS recall
FROM flags GROUP BY month, rule
