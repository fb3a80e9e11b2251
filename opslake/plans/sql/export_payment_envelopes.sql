SELECT extract_date, envelope_no, count(*) AS record_count, min(payment_id) AS first_payment_id,
    max(payment_id) AS last_payment_id, sum(amount) AS amount_total
FROM (
    SELECT *, (row_number() OVER (PARTITION BY extract_date ORDER BY payment_id) - 1) // 5000 + 1 AS envelope_no
    FROM payments_clean)
GROUP BY ALL
