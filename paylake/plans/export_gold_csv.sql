SELECT 'dim_date' AS table_name, count(*) AS rows_written FROM dim_date
UNION ALL SELECT 'dim_status', count(*) FROM dim_status
UNION ALL SELECT 'dim_users', count(*) FROM dim_users
UNION ALL SELECT 'fact_transactions', count(*) FROM fact
