WITH entries AS (
    SELECT batch_date, column_name, value FROM (
        SELECT batch_date, unnest([
            {'column_name': 'event_id', 'value': event_id}, {'column_name': 'transaction_id', 'value': transaction_id},
            {'column_name': 'timestamp_brt', 'value': timestamp_brt}, {'column_name': 'transaction_amount', 'value': transaction_amount},
            {'column_name': 'fee_charged', 'value': CAST(fee_charged AS VARCHAR)}, {'column_name': 'status', 'value': status},
            {'column_name': 'transaction_type', 'value': transaction_type},
            {'column_name': 'transaction_category', 'value': transaction_category},
            {'column_name': 'customer_id', 'value': customer.customer_id},
            {'column_name': 'customer_full_name', 'value': customer.full_name},
            {'column_name': 'customer_document_cpf', 'value': customer.document_cpf},
            {'column_name': 'customer_signup_date', 'value': customer.signup_date},
            {'column_name': 'device_os', 'value': device_info.os}, {'column_name': 'device_ip_address', 'value': device_info.ip_address},
            {'column_name': 'channel', 'value': channel}], recursive := true)
        FROM raw_transactions)
), firsts AS (
    SELECT *, min(batch_date) OVER (PARTITION BY column_name, value) AS first_date FROM entries
)
SELECT batch_date, column_name, count(*) AS total_rows, count(*) - count(value) AS null_rows,
       count(*) FILTER (WHERE column_name <> 'fee_charged' AND regexp_full_match(value, '[ \t\r\n]*')) AS blank_rows,
       count(DISTINCT value) AS distinct_values,
       count(DISTINCT value) FILTER (WHERE first_date = batch_date) AS new_values
FROM firsts GROUP BY batch_date, column_name
