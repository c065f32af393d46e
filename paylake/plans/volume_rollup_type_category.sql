SELECT
    CASE grouping(transaction_type, transaction_category)
        WHEN 0 THEN 'type_category' WHEN 1 THEN 'type' ELSE 'total' END AS level,
    transaction_type, transaction_category, count(*) AS transactions,
    CAST(sum(amount) AS DECIMAL(25, 2)) AS volume
FROM silver
GROUP BY ROLLUP (transaction_type, transaction_category)
