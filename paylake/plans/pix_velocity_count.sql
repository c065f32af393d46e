SELECT event_id, batch_date, customer_id, event_ts, transaction_type, velocity_count FROM silver
