WITH states AS (
    SELECT DISTINCT customer_id, extract_date,
        arg_max([loyalty_tier, email, phone], (updated_at, ingestion_timestamp, batch_id))
            OVER (PARTITION BY customer_id ORDER BY extract_date) AS state
    FROM customers_rows WHERE faults = ''
)
SELECT customer_id, (row_number() OVER life)::INTEGER AS version_no, state[1] AS loyalty_tier, state[2] AS email,
    state[3] AS phone, extract_date AS valid_from, lead(extract_date) OVER life AS valid_to,
    valid_to IS NULL AS is_current
FROM (
    SELECT * FROM states
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY customer_id ORDER BY extract_date))
WINDOW life AS (PARTITION BY customer_id ORDER BY extract_date)
