SELECT booking_id, booking_ref, customer_id, flight_id, booking_ts, cabin_class, seat_number, fare_amount,
    booking_status, created_at, updated_at, min(extract_date) AS first_extract_date
FROM bookings_rows WHERE faults = '' GROUP BY ALL
