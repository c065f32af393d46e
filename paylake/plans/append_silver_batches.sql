SELECT * FROM silver UNION ALL SELECT * FROM silver
