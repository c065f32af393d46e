SELECT
    customer_id,
    customer_name,
    document_masked,
    signup_date,
    strftime(signup_date, '%Y-%m') AS cohort_month,
    CAST(year(signup_date) AS BIGINT) AS cohort_year,
    TIMESTAMP '2020-01-01 00:00:00' AS start_date,
    CAST(NULL AS TIMESTAMP) AS end_date,
    true AS is_current
FROM (
    SELECT
        customer_id, customer_name, document_masked,
        CASE WHEN regexp_full_match(signup_text, '\d{1,2}/\d{1,2}/\d{4}')
             THEN CAST(try_strptime(signup_text, '%d/%m/%Y') AS DATE) END AS signup_date
    FROM (
        SELECT customer_id, max(customer_name) AS customer_name,
               max(document_masked) AS document_masked, max(signup_text) AS signup_text
        FROM silver GROUP BY customer_id
    )
)
