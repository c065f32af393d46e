-- Silver keyed by event: each batch is scored over all of its rows, copies
-- within a batch collapse to the first copy in scoring order (its position
-- comes from the same window pass as its scores), and the latest batch's
-- version of each event wins.
WITH measured AS (
    SELECT
        *,
        CAST(amount * 100 AS HUGEINT) AS cents,
        CAST(epoch(event_ts) AS BIGINT) AS sec,
        CASE WHEN transaction_type = 'pix' THEN 1 ELSE 0 END AS is_pix
    FROM typed
),
windowed AS (
    SELECT
        *,
        sum(cents) OVER (
            PARTITION BY customer_id, batch_date
            ORDER BY event_ts ASC NULLS FIRST, event_id ASC
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS cents_before,
        count(amount) OVER (
            PARTITION BY customer_id, batch_date
            ORDER BY event_ts ASC NULLS FIRST, event_id ASC
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS n_before,
        count(*) OVER (
            PARTITION BY customer_id, batch_date
            ORDER BY event_ts ASC NULLS FIRST, event_id ASC
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pos,
        CASE
            WHEN sec IS NULL THEN sum(is_pix) OVER (
                PARTITION BY customer_id, batch_date, sec IS NULL)
            ELSE sum(is_pix) OVER (
                PARTITION BY customer_id, batch_date, sec IS NULL
                ORDER BY sec
                RANGE BETWEEN 600 PRECEDING AND CURRENT ROW)
        END AS pix_recent
    FROM measured
),
scored AS (
    SELECT
        *,
        CASE
            WHEN n_before > 0 THEN CAST(
                CAST(CASE
                    WHEN cents_before >= 0
                    THEN (2 * cents_before * 10000 + n_before) // (2 * n_before)
                    ELSE -((2 * (-cents_before) * 10000 + n_before) // (2 * n_before))
                END AS DECIMAL(19, 0)) * 0.000001 AS DECIMAL(19, 6))
        END AS prior_avg_amount,
        CAST(pix_recent AS BIGINT) AS velocity_count
    FROM windowed
),
silver_positioned AS (
    SELECT
        event_id,
        transaction_id,
        event_ts,
        customer_id,
        customer_name,
        document_masked,
        signup_text,
        transaction_type,
        transaction_category,
        status,
        amount,
        fee,
        device_os,
        device_ip_address,
        prior_avg_amount,
        velocity_count,
        coalesce(velocity_count > 3, false)
            OR coalesce(amount > coalesce(prior_avg_amount, amount) * 3, false)
            OR coalesce(amount > 10000.00, false) AS is_suspicious,
        batch_date,
        pos
    FROM scored
),
firsts AS (
    SELECT * EXCLUDE (pos, rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY event_id, batch_date ORDER BY pos) AS rn
        FROM silver_positioned
    ) WHERE rn = 1
)
SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY batch_date DESC) AS rn
    FROM firsts
) WHERE rn = 1
