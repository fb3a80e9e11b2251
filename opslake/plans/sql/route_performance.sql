WITH flights AS (
    SELECT flight_id, f.airline_id, route_id, capacity, distance_km
    FROM flights_clean f JOIN aircraft_clean USING (aircraft_id) WHERE f.status != 'cancelled'
)
SELECT airline_id, route_id, flights, seats, seat_km, coalesce(travellers, 0) AS passengers,
    coalesce(revenue, 0) AS revenue_usd, if(seat_km > 0, revenue_usd / seat_km, NULL) AS revenue_per_seat_km,
    avg_rating,
    (rank() OVER (PARTITION BY airline_id ORDER BY passengers DESC))::INTEGER AS passenger_rank
FROM (
    SELECT airline_id, route_id, count(*) AS flights, sum(capacity)::BIGINT AS seats,
        sum(capacity * distance_km) AS seat_km
    FROM flights GROUP BY ALL)
LEFT JOIN (
    SELECT airline_id, route_id, count(*) AS travellers FROM flights JOIN bookings_clean USING (flight_id)
    WHERE booking_status IN ('confirmed', 'checked_in') GROUP BY ALL) USING (airline_id, route_id)
LEFT JOIN (
    SELECT airline_id, route_id, sum(amount) AS revenue
    FROM flights JOIN bookings_clean USING (flight_id) JOIN payments_clean USING (booking_id)
    WHERE status = 'captured' AND currency = 'USD' GROUP BY ALL) USING (airline_id, route_id)
LEFT JOIN (
    SELECT airline_id, route_id, avg(rating) AS avg_rating FROM flights JOIN feedback_clean USING (flight_id)
    GROUP BY ALL) USING (airline_id, route_id)
