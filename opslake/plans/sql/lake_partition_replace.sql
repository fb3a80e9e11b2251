SELECT DISTINCT extract_date AS ingestion_date, split_part(file_name, '_', 1) AS site, booking_id, batch_id,
    booking_status, fare_amount
FROM bookings_rows
QUALIFY rank() OVER (PARTITION BY extract_date, site ORDER BY ingestion_timestamp DESC, batch_id DESC) = 1
