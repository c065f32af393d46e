SELECT batch_date, count(*) AS transactions, count(DISTINCT customer_id) AS customers,
       CAST(sum(amount) AS DECIMAL(25, 2)) AS volume, CAST(sum(fee) AS DECIMAL(25, 2)) AS fees,
       count_if(is_suspicious) AS alerts,
       coalesce(CAST(count_if(is_suspicious) AS DOUBLE) * 100.0 / nullif(CAST(count(*) AS DOUBLE), 0), 0.0) AS alert_pct
FROM silver GROUP BY batch_date
