-- One row per event: its first delivery.
SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY batch_date ASC) AS rn
    FROM bronze
) WHERE rn = 1
