SELECT customer_id, issue FROM (
    SELECT customer_id, 'name_missing' AS issue, full_name IS NULL
           OR regexp_replace(full_name, '^\s+|\s+$', '', 'g') = '' AS failed FROM customer_master
    UNION ALL SELECT customer_id, 'name_untrimmed', regexp_matches(full_name, '^\s|\s$') FROM customer_master
    UNION ALL SELECT customer_id, 'name_not_nfc', nfc_normalize(full_name) <> full_name FROM customer_master
    UNION ALL SELECT customer_id, 'document_missing', document_cpf IS NULL OR document_cpf = '' FROM customer_master
    UNION ALL SELECT customer_id, 'document_bad', document_cpf <> ''
        AND NOT regexp_full_match(document_cpf, '\d{3}\.\d{3}\.\d{3}-\d{2}|\d{11}') FROM customer_master
    UNION ALL SELECT customer_id, 'signup_missing', signup_date IS NULL OR signup_date = '' FROM customer_master
    UNION ALL SELECT customer_id, 'signup_bad', signup_date <> '' AND (CASE WHEN regexp_full_match(signup_date, '\d{1,2}/\d{1,2}/\d{4}') THEN CAST(try_strptime(signup_date, '%d/%m/%Y') AS DATE) END) IS NULL FROM customer_master
) WHERE coalesce(failed, false)
