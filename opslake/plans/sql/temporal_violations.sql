SELECT entity, id AS record_id, 'updated_before_created' AS rule_name, updated_at AS event_ts, created_at AS limit_ts
FROM all_current WHERE updated_at < created_at
UNION ALL
SELECT 'bookings', booking_id, 'booked_after_departure', booking_ts, scheduled_departure_ts
FROM bookings_current JOIN flights_current USING (flight_id) WHERE booking_ts >= scheduled_departure_ts
UNION ALL
SELECT 'payments', payment_id, 'paid_before_booking', payment_ts, booking_ts
FROM payments_current JOIN bookings_current USING (booking_id) WHERE payment_ts <= booking_ts
UNION ALL
SELECT 'customer_feedback', feedback_id, 'feedback_before_arrival', submitted_ts,
    coalesce(actual_arrival_ts, scheduled_arrival_ts) AS arrival_ts
FROM feedback_current JOIN flights_current USING (flight_id) WHERE submitted_ts <= arrival_ts
