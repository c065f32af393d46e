SELECT
    event_id, batch_date, customer_id, amount, prior_avg_amount, velocity_count,
    coalesce(velocity_count > 3, false) AS velocity_hit,
    coalesce(amount > coalesce(prior_avg_amount, amount) * 3, false) AS spike_hit,
    coalesce(amount > 10000.00, false) AS ceiling_hit,
    is_suspicious
FROM silver
