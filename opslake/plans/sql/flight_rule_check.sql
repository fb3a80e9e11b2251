SELECT * FROM (
    SELECT flight_id, unnest([
        if(f.status = 'cancelled' AND (actual_departure_ts IS NOT NULL OR actual_arrival_ts IS NOT NULL),
            'cancelled_with_actuals', NULL),
        if(f.status = 'cancelled' AND cancellation_reason IS NULL, 'cancelled_without_reason', NULL),
        if(f.status = 'arrived' AND actual_departure_ts IS NULL, 'arrived_without_departure', NULL),
        if(NOT scheduled_arrival_ts > scheduled_departure_ts, 'arrival_not_after_departure', NULL),
        if(f.status = 'arrived' AND delay_minutes >= 15 OR f.status = 'delayed' AND delay_minutes < 15
            OR f.status = 'cancelled' AND delay_minutes != 0, 'status_against_delay', NULL),
        if(a.airline_id != f.airline_id, 'aircraft_of_other_airline', NULL),
        if(r.airline_id != f.airline_id, 'route_of_other_airline', NULL),
        if(r.origin_airport_id != f.origin_airport_id OR r.dest_airport_id != f.dest_airport_id,
            'airports_differ_from_route', NULL)]) AS rule_name, f.status, f.airline_id
    FROM flights_current f LEFT JOIN aircraft_current a USING (aircraft_id) LEFT JOIN routes_current r USING (route_id))
WHERE rule_name IS NOT NULL
