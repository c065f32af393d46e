-- Risk scores with the customer's whole history across batches.
WITH measured AS (
    SELECT *, CAST(amount * 100 AS HUGEINT) AS cents, CAST(epoch(event_ts) AS BIGINT) AS sec,
           CASE WHEN transaction_type = 'pix' THEN 1 ELSE 0 END AS is_pix
    FROM typed
),
windowed AS (
    SELECT *,
        sum(cents) OVER w AS cents_before,
        count(amount) OVER w AS n_before,
        CASE WHEN sec IS NULL
             THEN sum(is_pix) OVER (PARTITION BY customer_id, sec IS NULL)
             ELSE sum(is_pix) OVER (PARTITION BY customer_id, sec IS NULL ORDER BY sec
                                    RANGE BETWEEN 600 PRECEDING AND CURRENT ROW)
        END AS pix_recent
    FROM measured
    WINDOW w AS (PARTITION BY customer_id
                 ORDER BY event_ts ASC NULLS FIRST, event_id ASC, batch_date ASC
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
),
scored AS (
    SELECT *,
        CASE WHEN n_before > 0 THEN CAST(CAST(CASE
            WHEN cents_before >= 0 THEN (2 * cents_before * 10000 + n_before) // (2 * n_before)
            ELSE -((2 * (-cents_before) * 10000 + n_before) // (2 * n_before))
        END AS DECIMAL(19, 0)) * 0.000001 AS DECIMAL(19, 6)) END AS prior_avg_amount,
        CAST(pix_recent AS BIGINT) AS velocity_count
    FROM windowed
)
SELECT
    event_id, batch_date, customer_id, event_ts, amount, prior_avg_amount, velocity_count,
    coalesce(velocity_count > 3, false)
        OR coalesce(amount > coalesce(prior_avg_amount, amount) * 3, false)
        OR coalesce(amount > 10000.00, false) AS is_suspicious
FROM scored
