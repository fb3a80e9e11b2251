SELECT booking_id, booking_ref, customer_id, flight_id, fare_amount, booking_status, updated_at, raw_rows, exact_copies,
    if(booking_ref IS NULL, 0, count(*) OVER same - 1) AS displaced_ids
FROM bookings_current JOIN (
    SELECT booking_id, count(*) AS raw_rows, count(*) - count(DISTINCT batch_id) AS exact_copies
    FROM pss_bookings GROUP BY ALL) USING (booking_id)
WINDOW same AS (PARTITION BY booking_ref)
QUALIFY booking_ref IS NULL OR row_number() OVER (same ORDER BY updated_at DESC NULLS LAST, booking_id) = 1
