SELECT 'date_null' AS check_name, count_if(date_key IS NULL) AS bad_rows FROM fact
UNION ALL SELECT 'status_null', count_if(status_key IS NULL) FROM fact
UNION ALL SELECT 'customer_null', count_if(customer_id IS NULL) FROM fact
UNION ALL SELECT 'date_orphan', count(*) FROM fact
    WHERE date_key IS NOT NULL AND date_key NOT IN (SELECT date_key FROM dim_date WHERE date_key IS NOT NULL)
UNION ALL SELECT 'status_orphan', count(*) FROM fact
    WHERE status_key IS NOT NULL AND status_key NOT IN (SELECT status_key FROM dim_status WHERE status_key IS NOT NULL)
UNION ALL SELECT 'customer_orphan', count(*) FROM fact
    WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM dim_users WHERE customer_id IS NOT NULL)
UNION ALL SELECT 'date_dup', coalesce(sum(n), 0) FROM (
    SELECT count(*) AS n FROM dim_date WHERE date_key IS NOT NULL GROUP BY date_key HAVING count(*) > 1)
UNION ALL SELECT 'status_dup', coalesce(sum(n), 0) FROM (
    SELECT count(*) AS n FROM dim_status WHERE status_key IS NOT NULL GROUP BY status_key HAVING count(*) > 1)
UNION ALL SELECT 'customer_dup', coalesce(sum(n), 0) FROM (
    SELECT count(*) AS n FROM dim_users WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) > 1)
