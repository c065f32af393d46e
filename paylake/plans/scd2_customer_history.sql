WITH rows AS (
    SELECT customer_id, event_ts, event_id, batch_date, customer_name, document_masked, signup_text,
           row_number() OVER w AS rn,
           lag(customer_name) OVER w AS p_name, lag(document_masked) OVER w AS p_doc,
           lag(signup_text) OVER w AS p_signup
    FROM silver
    WHERE customer_id IS NOT NULL AND event_ts IS NOT NULL
    WINDOW w AS (PARTITION BY customer_id ORDER BY event_ts, event_id, batch_date)
),
starts AS (
    SELECT * FROM rows
    WHERE rn = 1 OR customer_name IS DISTINCT FROM p_name OR document_masked IS DISTINCT FROM p_doc
       OR signup_text IS DISTINCT FROM p_signup
)
SELECT customer_id,
       row_number() OVER v AS version_no,
       customer_name, document_masked, signup_text,
       event_ts AS start_date,
       lead(event_ts) OVER v AS end_date,
       lead(event_ts) OVER v IS NULL AS is_current
FROM starts
WINDOW v AS (PARTITION BY customer_id ORDER BY event_ts, event_id, batch_date)
