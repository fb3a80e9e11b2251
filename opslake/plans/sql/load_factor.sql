SELECT *, if(capacity > 0, bookings / capacity, NULL) AS load_factor,
    if(capacity > 0, seats_held / capacity, NULL) AS held_factor, bookings > capacity AS over_capacity
FROM (
    SELECT flight_id, capacity, count(booking_id) AS bookings,
        count(*) FILTER (booking_status NOT IN ('cancelled', 'refunded')) AS seats_held
    FROM flights_clean LEFT JOIN aircraft_clean USING (aircraft_id) LEFT JOIN bookings_clean USING (flight_id)
    GROUP BY ALL)
