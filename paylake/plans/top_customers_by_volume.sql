SELECT * FROM (
    SELECT CAST(row_number() OVER (ORDER BY volume DESC, customer_id ASC) AS INTEGER) AS rank,
           customer_id, volume, transactions
    FROM (
        SELECT customer_id, CAST(sum(amount) AS DECIMAL(25, 2)) AS volume, count(*) AS transactions
        FROM silver WHERE customer_id IS NOT NULL GROUP BY customer_id
    ) WHERE volume IS NOT NULL
) WHERE rank <= 100
