SELECT 'dim_airline' AS table_name, count(*) AS row_count, count(*) AS natural_ids, NULL::DOUBLE AS control_total
FROM airlines_clean
UNION ALL SELECT 'dim_airport', count(*), count(*), NULL FROM airports_clean
UNION ALL SELECT 'dim_aircraft', count(*), count(*), NULL FROM aircraft_clean
UNION ALL SELECT 'dim_route', count(*), count(*), NULL FROM routes_clean
UNION ALL SELECT 'dim_customer', count(*), count(DISTINCT customer_id), NULL FROM customer_versions
UNION ALL
SELECT 'fact_flight', count(*), count(*), coalesce(sum(delay_minutes), 0)
FROM flights_clean
WHERE airline_id IN (SELECT airline_id FROM airlines_clean) AND aircraft_id IN (SELECT aircraft_id FROM aircraft_clean)
    AND route_id IN (SELECT route_id FROM routes_clean) AND origin_airport_id IN (SELECT airport_id FROM airports_clean)
    AND dest_airport_id IN (SELECT airport_id FROM airports_clean)
UNION ALL
SELECT 'fact_booking', count(*), count(*), coalesce(sum(fare_amount), 0)
FROM bookings_clean SEMI JOIN customers_clean USING (customer_id) SEMI JOIN flights_clean USING (flight_id)
UNION ALL
SELECT 'fact_revenue', count(*), count(*), coalesce(sum(amount), 0)
FROM payments_clean SEMI JOIN bookings_clean USING (booking_id)
