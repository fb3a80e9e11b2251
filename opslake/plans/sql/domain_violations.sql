WITH renamed (entity, column_name, stored_name) AS (VALUES
    ('airlines', 'iata_code', 'iata'), ('airlines', 'icao_code', 'icao'), ('airlines', 'headquarters_city', 'hq_city'),
    ('airports', 'iata_code', 'iata'), ('airports', 'icao_code', 'icao'), ('airports', 'region', 'geo_region'),
    ('airports', 'timezone', 'tz'), ('airports', 'latitude', 'lat'), ('airports', 'longitude', 'lon'),
    ('routes', 'airline_id', 'al_id'), ('routes', 'origin_airport_id', 'orig_id'),
    ('routes', 'dest_airport_id', 'dest_id'), ('routes', 'distance_km', 'dist_km'),
    ('routes', 'typical_duration_min', 'block_min'), ('routes', 'is_international', 'intl_flag'),
    ('customers', 'date_of_birth', 'dob'),
    ('flights', 'flight_number', 'flight_no'), ('flights', 'airline_id', 'carrier_id'),
    ('flights', 'aircraft_id', 'tail_ac_id'), ('flights', 'origin_airport_id', 'orig_airport_id'),
    ('flights', 'scheduled_departure_ts', 'skd_dep_utc'), ('flights', 'scheduled_arrival_ts', 'skd_arr_utc'),
    ('flights', 'status', 'flt_status'), ('flights', 'delay_minutes', 'delay_min'),
    ('flights', 'cancellation_reason', 'cxl_reason'), ('flights', 'distance_km', 'dist_km'),
    ('flights', 'created_at', 'created_ts'), ('flights', 'updated_at', 'updated_ts'),
    ('bookings', 'booking_ref', 'pnr'), ('bookings', 'customer_id', 'pax_id'), ('bookings', 'flight_id', 'flt_id'),
    ('bookings', 'booking_ts', 'booked_at'), ('bookings', 'cabin_class', 'cabin'), ('bookings', 'seat_number', 'seat'),
    ('bookings', 'fare_amount', 'fare_usd'), ('bookings', 'booking_status', 'pnr_status'),
    ('payments', 'payment_ts', 'paid_at'), ('payments', 'method', 'pay_method'),
    ('payments', 'transaction_ref', 'txn_ref'),
    ('baggage', 'booking_id', 'pnr_booking_id'), ('baggage', 'tag_number', 'bag_tag'),
    ('baggage', 'piece_count', 'pieces'), ('baggage', 'status', 'bag_status'),
    ('customer_feedback', 'nps_score', 'nps'), ('customer_feedback', 'submitted_ts', 'submitted_at')
),
records AS (
    SELECT 'airlines' AS entity, airline_id AS record_id, faults, to_json(r) AS cells FROM airlines_current r
    UNION ALL SELECT 'airports', airport_id, faults, to_json(r) FROM airports_current r
    UNION ALL SELECT 'aircraft', aircraft_id, faults, to_json(r) FROM aircraft_current r
    UNION ALL SELECT 'routes', route_id, faults, to_json(r) FROM routes_current r
    UNION ALL SELECT 'customers', customer_id, faults, to_json(r) FROM customers_current r
    UNION ALL SELECT 'flights', flight_id, faults, to_json(r) FROM flights_current r
    UNION ALL SELECT 'bookings', booking_id, faults, to_json(r) FROM bookings_current r
    UNION ALL SELECT 'payments', payment_id, faults, to_json(r) FROM payments_current r
    UNION ALL SELECT 'baggage', baggage_id, faults, to_json(r) FROM baggage_current r
    UNION ALL SELECT 'customer_feedback', feedback_id, faults, to_json(r) FROM feedback_current r
)
SELECT entity, record_id, column_name,
    CASE
        WHEN (cells ->> column_name) IS NOT NULL THEN 'out_of_domain'
        WHEN read_trim(raw_value) IS NULL THEN 'missing'
        ELSE 'unreadable'
    END AS problem, raw_value
FROM (
    SELECT *, json_extract_string(cells, '$.sent.' || coalesce(stored_name, column_name)) AS raw_value
    FROM (SELECT *, unnest(string_split(faults, ',')) AS column_name FROM records WHERE faults != '')
    LEFT JOIN renamed USING (entity, column_name))
