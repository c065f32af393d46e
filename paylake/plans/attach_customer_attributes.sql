SELECT r.event_id, r.batch_date, r.customer.customer_id AS customer_id,
       m.full_name AS master_full_name, m.document_cpf AS master_document_cpf,
       m.signup_date AS master_signup_date
FROM raw_transactions r LEFT JOIN customer_master m ON r.customer.customer_id = m.customer_id
