SELECT b.booking_id, b.customer_id, booking_ts, feedback_id, submitted_ts, rating, nps_score
FROM bookings_clean b
ASOF LEFT JOIN (SELECT DISTINCT ON (customer_id, submitted_ts) * FROM feedback_clean ORDER BY feedback_id DESC) f
    ON f.customer_id = b.customer_id AND booking_ts > submitted_ts
