WITH kept AS (
    SELECT DISTINCT ON (payment_id, extract_date) * FROM payments_rows WHERE faults = ''
    ORDER BY updated_at DESC, ingestion_timestamp DESC, batch_id DESC
)
SELECT extract_date AS ingestion_date, rows_read, count(payment_id) AS row_count,
    coalesce(sum(amount), 0) AS amount_total, 1::BIGINT AS audit_entries
FROM (SELECT extract_date, count(*) AS rows_read FROM pay_settlements GROUP BY ALL) LEFT JOIN kept USING (extract_date)
GROUP BY ALL
