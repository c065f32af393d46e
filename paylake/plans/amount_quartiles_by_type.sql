-- p_q is the smallest amount with at least q * n amounts at or below it.
WITH ranked AS (
    SELECT transaction_type, amount,
           count(*) OVER (PARTITION BY transaction_type ORDER BY amount
                          RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS at_or_below,
           count(*) OVER (PARTITION BY transaction_type) AS n
    FROM silver WHERE amount IS NOT NULL
)
SELECT transaction_type, max(n) AS n, min(amount) AS min_amount,
       min(amount) FILTER (WHERE at_or_below * 4 >= n) AS p25,
       min(amount) FILTER (WHERE at_or_below * 4 >= n * 2) AS p50,
       min(amount) FILTER (WHERE at_or_below * 4 >= n * 3) AS p75,
       max(amount) AS max_amount
FROM ranked GROUP BY transaction_type
