SELECT flight_id, seat_ordinal, seat_number, count(booking_id) AS claims,
    first(booking_id ORDER BY booking_ts, booking_id) AS booking_id
FROM (
    SELECT *, (seat_ordinal // 6 + 1) || chr(65 + (seat_ordinal % 6)::INTEGER) AS seat_number
    FROM (
        SELECT flight_id, unnest(range(capacity)) AS seat_ordinal
        FROM flights_clean f JOIN aircraft_clean USING (aircraft_id) WHERE f.status != 'cancelled'))
LEFT JOIN (SELECT * FROM bookings_clean WHERE booking_status NOT IN ('cancelled', 'refunded'))
    USING (flight_id, seat_number)
GROUP BY ALL
