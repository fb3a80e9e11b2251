SELECT customer_id, email, count(email) OVER same AS group_size,
    row_number() OVER (same ORDER BY customer_id) AS email_rank, min(customer_id) OVER same AS kept_customer_id,
    email_rank > 1 AS is_rejected
FROM customers_current
WINDOW same AS (PARTITION BY email)
QUALIFY group_size > 1
