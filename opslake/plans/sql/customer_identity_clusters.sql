WITH RECURSIVE contacts AS (
    SELECT DISTINCT customer_id, unnest(['email ' || email, 'phone ' || phone]) AS contact FROM customers_rows
),
links AS MATERIALIZED (SELECT a.customer_id AS a, b.customer_id AS b FROM contacts a JOIN contacts b USING (contact)),
reach (customer_id, other) AS (
    SELECT customer_id, customer_id FROM crm_customers
    UNION
    SELECT customer_id, b FROM reach JOIN links ON a = other
)
SELECT customer_id, min(other) AS cluster_id, count(*) AS cluster_size FROM reach GROUP BY ALL
