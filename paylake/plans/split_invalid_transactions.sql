SELECT event_id, batch_date, raw_time_text AS timestamp_brt, raw_amount_text AS transaction_amount,
       CASE WHEN event_ts IS NULL AND amount IS NULL THEN 'bad_time_and_amount'
            WHEN event_ts IS NULL THEN 'bad_time' ELSE 'bad_amount' END AS reason
FROM typed
WHERE event_ts IS NULL OR amount IS NULL
