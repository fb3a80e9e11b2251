WITH rules AS (
    SELECT entity, unnest(string_split(names, ' ')) AS rule_name
    FROM (VALUES
        ('airlines', 'unique:airlines.iata_code'),
        ('aircraft', 'unique:aircraft.tail_number fk:aircraft.airline_id'),
        ('routes', 'fk:routes.airline_id fk:routes.origin_airport_id fk:routes.dest_airport_id route_loop'),
        ('customers', 'unique:customers.email'),
        ('flights', 'fk:flights.airline_id fk:flights.aircraft_id fk:flights.route_id fk:flights.origin_airport_id'),
        ('flights', 'fk:flights.dest_airport_id cancelled_departed arrival_order aircraft_owner route_owner'),
        ('bookings', 'unique:bookings.booking_ref fk:bookings.customer_id fk:bookings.flight_id booking_order'),
        ('payments', 'fk:payments.booking_id'),
        ('baggage', 'fk:baggage.booking_id'),
        ('customer_feedback', 'fk:customer_feedback.customer_id fk:customer_feedback.flight_id'),
        ('customer_feedback', 'fk:customer_feedback.booking_id')) AS listed (entity, names)
),
offences AS (
    SELECT 'fk:' || entity || '.' || column_name AS rule_name
    FROM dangling_links SEMI JOIN all_current USING (entity, id, batch_id)
    UNION ALL
    SELECT 'unique:airlines.iata_code' FROM airlines_current QUALIFY count(iata_code) OVER (PARTITION BY iata_code) > 1
    UNION ALL
    SELECT 'unique:aircraft.tail_number' FROM aircraft_current
    QUALIFY count(tail_number) OVER (PARTITION BY tail_number) > 1
    UNION ALL
    SELECT 'unique:customers.email' FROM customers_current QUALIFY count(email) OVER (PARTITION BY email) > 1
    UNION ALL
    SELECT 'unique:bookings.booking_ref' FROM bookings_current
    QUALIFY count(booking_ref) OVER (PARTITION BY booking_ref) > 1
    UNION ALL
    SELECT 'route_loop' FROM routes_current WHERE origin_airport_id = dest_airport_id
    UNION ALL
    SELECT 'cancelled_departed' FROM flights_current WHERE status = 'cancelled' AND actual_departure_ts IS NOT NULL
    UNION ALL
    SELECT 'arrival_order' FROM flights_current WHERE scheduled_arrival_ts <= scheduled_departure_ts
    UNION ALL
    SELECT 'aircraft_owner' FROM flights_current f JOIN aircraft_current a USING (aircraft_id)
    WHERE f.airline_id != a.airline_id
    UNION ALL
    SELECT 'route_owner' FROM flights_current f JOIN routes_current r USING (route_id)
    WHERE f.airline_id != r.airline_id
    UNION ALL
    SELECT 'booking_order' FROM bookings_current JOIN flights_current USING (flight_id)
    WHERE booking_ts >= scheduled_departure_ts
)
SELECT *, violations = 0 AS passed
FROM (
    SELECT rule_name, (SELECT count(*) FROM all_current c WHERE c.entity = rules.entity) AS checked,
        (SELECT count(*) FROM offences o WHERE o.rule_name = rules.rule_name) AS violations
    FROM rules)
