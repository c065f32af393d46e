SELECT * FROM (
    SELECT r.customer.customer_id AS customer_id, count(*) AS rows,
           count_if(r.customer.full_name IS DISTINCT FROM m.full_name) AS name_mismatch_rows,
           count_if(r.customer.document_cpf IS DISTINCT FROM m.document_cpf) AS document_mismatch_rows,
           count_if(r.customer.signup_date IS DISTINCT FROM m.signup_date) AS signup_mismatch_rows
    FROM raw_transactions r JOIN customer_master m ON r.customer.customer_id = m.customer_id
    GROUP BY r.customer.customer_id
) WHERE name_mismatch_rows + document_mismatch_rows + signup_mismatch_rows > 0
