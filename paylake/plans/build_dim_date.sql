SELECT
    CAST(year(d) * 10000 + month(d) * 100 + day(d) AS INTEGER) AS date_key,
    d AS calendar_date,
    CAST(day(d) AS BIGINT) AS day,
    CAST(month(d) AS BIGINT) AS month,
    strftime(d, '%B') AS month_name,
    CAST(year(d) AS BIGINT) AS year,
    'Q' || CAST(quarter(d) AS VARCHAR) AS quarter
FROM (SELECT DISTINCT CAST(event_ts AS DATE) AS d FROM silver)
ORDER BY d ASC NULLS LAST
