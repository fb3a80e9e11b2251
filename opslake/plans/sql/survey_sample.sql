SELECT booking_id, customer_id, flight_id, ('0x' || h[7:8] || h[5:6] || h[3:4] || h[1:2])::BIGINT AS draw
FROM (SELECT *, sha256('42|bookings|' || booking_id) AS h FROM bookings_clean) JOIN flights_clean USING (flight_id)
WHERE booking_status IN ('confirmed', 'checked_in') AND status != 'cancelled'
QUALIFY row_number() OVER (ORDER BY draw, booking_id) <= 12 * count(*) OVER () // 100
