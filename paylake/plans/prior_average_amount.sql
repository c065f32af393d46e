SELECT event_id, batch_date, customer_id, event_ts, amount, prior_avg_amount FROM silver
