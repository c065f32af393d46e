SELECT customer_id, signup_date FROM customer_master
WHERE customer_id NOT IN (
    SELECT customer.customer_id FROM raw_transactions WHERE customer.customer_id IS NOT NULL)
