SELECT product_id, count(sale_id) AS sales, CAST(sum(amount) AS DECIMAL(25, 2)) AS revenue,
       max(sale_date) AS last_sale_date
FROM product_sales GROUP BY product_id
