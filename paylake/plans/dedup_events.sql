-- One row per event: its latest delivery.
SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY batch_date DESC) AS rn
    FROM bronze
) WHERE rn = 1
