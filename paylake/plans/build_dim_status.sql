SELECT
    md5(status) AS status_key,
    status,
    CASE status
        WHEN 'pending' THEN 'Pendente'
        WHEN 'approved' THEN 'Aprovada'
        WHEN 'denied' THEN 'Recusada'
        ELSE status
    END AS status_label,
    TIMESTAMP '2020-01-01 00:00:00' AS start_date,
    CAST(NULL AS TIMESTAMP) AS end_date,
    true AS is_current
FROM (SELECT DISTINCT status FROM silver)
