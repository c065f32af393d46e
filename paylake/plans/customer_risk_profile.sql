-- Per customer: rule hits, alerts, share flagged, first and last alert.
SELECT customer_id, count(*) AS transactions,
       count_if(coalesce(velocity_count > 3, false)) AS velocity_hits,
       count_if(coalesce(amount > coalesce(prior_avg_amount, amount) * 3, false)) AS spike_hits,
       count_if(coalesce(amount > 10000.00, false)) AS ceiling_hits,
       count_if(is_suspicious) AS alerts,
       min(CASE WHEN is_suspicious THEN event_ts END) AS first_alert_ts,
       max(CASE WHEN is_suspicious THEN event_ts END) AS last_alert_ts,
       coalesce(CAST(count_if(is_suspicious) AS DOUBLE) * 100.0 / nullif(CAST(count(*) AS DOUBLE), 0), 0.0) AS alert_pct
FROM silver WHERE customer_id IS NOT NULL
GROUP BY customer_id
