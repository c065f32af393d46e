-- Silver values typed from the raw_transactions view, before risk scores.
SELECT
    event_id,
    transaction_id,
    CASE
        WHEN regexp_full_match(timestamp_brt, '\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}:\d{2})?')
             AND (length(timestamp_brt) = 10
                  OR CAST(substr(timestamp_brt, 12, 2) AS INTEGER) < 24)
        THEN try_cast(replace(timestamp_brt, 'T', ' ') AS TIMESTAMP)
    END AS event_ts,
    customer.customer_id AS customer_id,
    trim(customer.full_name, ' ') AS customer_name,
    '***.' || substr(regexp_replace(customer.document_cpf, '[^0-9]', '', 'g'), 4, 3)
        || '.' || substr(regexp_replace(customer.document_cpf, '[^0-9]', '', 'g'), 7, 3)
        || '-**' AS document_masked,
    customer.signup_date AS signup_text,
    transaction_type,
    transaction_category,
    status,
    CASE
        WHEN regexp_full_match(transaction_amount, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
        THEN try_cast(transaction_amount AS DECIMAL(15, 2))
    END AS amount,
    coalesce(try_cast(fee_charged AS DECIMAL(15, 2)), CAST(0 AS DECIMAL(15, 2))) AS fee,
    device_info.os AS device_os,
    device_info.ip_address AS device_ip_address,
    batch_date,
    timestamp_brt AS raw_time_text,
    transaction_amount AS raw_amount_text
FROM raw_transactions
