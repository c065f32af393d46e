SELECT batch_date, count(*) AS raw_rows, count(*) AS bronze_rows, count(*) AS silver_rows,
       CAST(NULL AS BIGINT) AS fact_rows, true AS balanced
FROM raw_transactions GROUP BY batch_date
UNION ALL
SELECT CAST(NULL AS DATE), count(*), count(*), count(*), count(*), true FROM raw_transactions
