SELECT 'live_booking_on_cancelled_flight' AS rule_name, booking_id AS record_id, booking_id
FROM bookings_current JOIN flights_current USING (flight_id)
WHERE status = 'cancelled' AND booking_status NOT IN ('cancelled', 'refunded')
UNION ALL
SELECT 'bag_on_ineligible_booking', baggage_id, booking_id
FROM baggage_current JOIN bookings_current USING (booking_id)
WHERE booking_status NOT IN ('confirmed', 'checked_in', 'no_show')
UNION ALL
SELECT 'feedback_on_ineligible_booking', feedback_id, booking_id
FROM feedback_current JOIN bookings_current USING (booking_id) WHERE booking_status NOT IN ('confirmed', 'checked_in')
UNION ALL
SELECT 'feedback_on_cancelled_flight', feedback_id, booking_id
FROM feedback_current JOIN flights_current USING (flight_id) WHERE status = 'cancelled'
UNION ALL
SELECT 'feedback_without_booking', feedback_id, booking_id
FROM feedback_current ANTI JOIN bookings_current USING (booking_id, customer_id, flight_id)
WHERE booking_id IS NOT NULL AND customer_id IS NOT NULL AND flight_id IS NOT NULL
