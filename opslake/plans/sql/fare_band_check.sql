SELECT booking_id, flight_id, cabin_class, fare_amount, low::DOUBLE AS low_fare, high::DOUBLE AS high_fare,
    if(fare < low, 'low', 'high') AS side
FROM (
    SELECT booking_id, flight_id, cabin_class, fare_amount, fare_amount::DECIMAL(30, 8) AS fare,
        0.11 * distance_km::DECIMAL(24, 8) * CASE cabin_class
            WHEN 'premium_economy' THEN 1.55 WHEN 'business' THEN 3.1 WHEN 'first' THEN 5.2 ELSE 1.0 END AS base,
        greatest(49, 0.82 * base) AS low, greatest(49, 1.35 * base) AS high
    FROM bookings_clean JOIN flights_clean USING (flight_id))
WHERE low - fare > 0.005 OR fare - high > 0.005
