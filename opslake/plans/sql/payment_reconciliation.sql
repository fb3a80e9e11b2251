SELECT booking_id, booking_status, fare_amount, count(payment_id) AS attempts,
    count(*) FILTER (status = 'captured') AS captures,
    coalesce(sum(amount) FILTER (status = 'captured' AND currency = 'USD'), 0) AS captured_usd,
    CASE
        WHEN booking_status IS NULL THEN 'no_booking'
        WHEN attempts = 0 THEN 'no_payment'
        WHEN booking_status = 'refunded' AND NOT bool_or(status = 'refunded') THEN 'refund_missing'
        WHEN bool_or(status = 'refunded') THEN 'refunded'
        WHEN captures = 0 THEN 'not_captured'
        WHEN captures >= 2 THEN 'captured_twice'
        WHEN bool_or(status = 'captured' AND currency != 'USD') THEN 'other_currency'
        WHEN captured_usd::DECIMAL(30, 8) NOT BETWEEN 0.98 * fare_amount::DECIMAL(30, 8) - 0.005
            AND 1.06 * fare_amount::DECIMAL(30, 8) + 0.005 THEN 'amount_mismatch'
        ELSE 'ok'
    END AS verdict
FROM bookings_clean FULL JOIN payments_clean USING (booking_id)
GROUP BY booking_id, booking_status, fare_amount
