SELECT DISTINCT booking_id, b.batch_id, b.extract_date, concat_ws(',',
    if(b.faults != '', 'invalid_value', NULL),
    if(b.customer_id IS NOT NULL AND c.customer_id IS NULL, 'orphan_passenger_id', NULL),
    if(b.flight_id IS NOT NULL AND f.flight_id IS NULL, 'orphan_flight_id', NULL),
    if(booking_ts >= scheduled_departure_ts, 'booked_after_departure', NULL)) AS reasons, b.sent.pnr, b.sent.fare_usd
FROM bookings_rows b LEFT JOIN customers_current c USING (customer_id) LEFT JOIN flights_current f USING (flight_id)
WHERE reasons != ''
