SELECT booking_id, payment_id, booking_ts, payment_ts, min(greatest(b.extract_date, p.extract_date)) AS matched_on
FROM bookings_rows b JOIN payments_rows p USING (booking_id)
WHERE b.faults = '' AND p.faults = '' AND status = 'captured'
    AND payment_ts > booking_ts AND payment_ts <= booking_ts + INTERVAL 90 MINUTE
GROUP BY ALL
