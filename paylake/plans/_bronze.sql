-- Flat bronze rows from the raw_transactions view.
SELECT
    event_id, transaction_id, timestamp_brt, transaction_amount, fee_charged, status,
    transaction_type, transaction_category,
    customer.customer_id AS customer_id,
    customer.full_name AS customer_full_name,
    customer.document_cpf AS customer_document_cpf,
    customer.signup_date AS customer_signup_date,
    device_info.os AS device_os,
    device_info.ip_address AS device_ip_address,
    batch_date
FROM raw_transactions
