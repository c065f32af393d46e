SELECT customer_id, customer_name, document_masked, signup AS signup_date, strftime(signup, '%Y-%m') AS cohort_month
FROM (
    SELECT customer_id, trim(full_name, ' ') AS customer_name,
           '***.' || substr(regexp_replace(document_cpf, '[^0-9]', '', 'g'), 4, 3) || '.'
               || substr(regexp_replace(document_cpf, '[^0-9]', '', 'g'), 7, 3) || '-**' AS document_masked,
           CASE WHEN regexp_full_match(signup_date, '\d{1,2}/\d{1,2}/\d{4}') THEN CAST(try_strptime(signup_date, '%d/%m/%Y') AS DATE) END AS signup
    FROM customer_master
)
