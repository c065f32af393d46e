SELECT
    transaction_id,
    customer_id,
    CAST(year(event_ts) * 10000 + month(event_ts) * 100 + day(event_ts) AS INTEGER) AS date_key,
    md5(status) AS status_key,
    transaction_type,
    transaction_category,
    event_ts,
    amount,
    fee,
    is_suspicious,
    prior_avg_amount,
    event_id
FROM silver
