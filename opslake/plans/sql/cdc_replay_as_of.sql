SELECT baggage_id, booking_id, piece_count, weight_kg, status, updated_at, extract_date,
    min(extract_date) OVER same AS first_extract_date, count(DISTINCT batch_id) OVER same AS deliveries
FROM baggage_rows WHERE faults = '' AND extract_date <= DATE '2026-08-25'
WINDOW same AS (PARTITION BY baggage_id)
QUALIFY row_number() OVER (same ORDER BY updated_at DESC, ingestion_timestamp DESC, batch_id DESC) = 1
