-- <entity>_rows: every raw row in canonical form, with its lineage, the raw row as `sent`, and in `faults`
-- the columns that make it invalid. <entity>_current and <entity>_clean: each id's newest row and newest valid row.
airlines_rows AS (
    SELECT *, concat_ws(',',
        if(iata_code IS NULL, 'iata_code', NULL), if(icao_code IS NULL, 'icao_code', NULL),
        if(airline_name IS NULL, 'airline_name', NULL), if(country IS NULL, 'country', NULL),
        if(alliance IS NULL, 'alliance', NULL), if(headquarters_city IS NULL, 'headquarters_city', NULL),
        if(founded_year IS NULL, 'founded_year', NULL), if(status IN ('active', 'inactive'), NULL, 'status'),
        if(created_at IS NULL, 'created_at', NULL), if(updated_at IS NULL, 'updated_at', NULL)) AS faults
    FROM (
        SELECT airline_id, read_trim(iata) AS iata_code, read_trim(icao) AS icao_code,
            read_trim(airline_name) AS airline_name, read_text(country) AS country, read_text(alliance) AS alliance,
            read_text(hq_city) AS headquarters_city, read_whole(founded_year) AS founded_year,
            read_lower(status) AS status, read_time(created_at) AS created_at, read_time(updated_at) AS updated_at,
            source_system, ingestion_timestamp, batch_id, file_name, extract_date, sent
        FROM mdm_airlines sent)
),
airports_rows AS (
    SELECT *, concat_ws(',',
        if(iata_code IS NULL, 'iata_code', NULL), if(icao_code IS NULL, 'icao_code', NULL),
        if(airport_name IS NULL, 'airport_name', NULL), if(city IS NULL, 'city', NULL),
        if(country IS NULL, 'country', NULL), if(region IS NULL, 'region', NULL),
        if(timezone IS NULL, 'timezone', NULL), if(latitude IS NULL, 'latitude', NULL),
        if(longitude IS NULL, 'longitude', NULL),
        if(created_at IS NULL, 'created_at', NULL), if(updated_at IS NULL, 'updated_at', NULL)) AS faults
    FROM (
        SELECT airport_id, read_trim(iata) AS iata_code, read_trim(icao) AS icao_code,
            read_text(airport_name) AS airport_name, read_text(city) AS city, read_text(country) AS country,
            read_text(geo_region) AS region, read_text(tz) AS timezone, read_number(lat) AS latitude,
            read_number(lon) AS longitude, read_time(created_at) AS created_at, read_time(updated_at) AS updated_at,
            source_system, ingestion_timestamp, batch_id, file_name, extract_date, sent
        FROM mdm_airports sent)
),
aircraft_rows AS (
    SELECT *, concat_ws(',',
        if(airline_id IS NULL, 'airline_id', NULL), if(tail_number IS NULL, 'tail_number', NULL),
        if(manufacturer IS NULL, 'manufacturer', NULL), if(model IS NULL, 'model', NULL),
        if(capacity IS NULL, 'capacity', NULL), if(manufacture_year IS NULL, 'manufacture_year', NULL),
        if(status IN ('active', 'maintenance', 'retired'), NULL, 'status'),
        if(created_at IS NULL, 'created_at', NULL), if(updated_at IS NULL, 'updated_at', NULL)) AS faults
    FROM (
        SELECT aircraft_id, airline_id, read_text(tail_number) AS tail_number,
            read_text(manufacturer) AS manufacturer, read_text(model) AS model, capacity, manufacture_year,
            read_text(status) AS status, created_at, updated_at,
            source_system, ingestion_timestamp, batch_id, file_name, extract_date, sent
        FROM mdm_aircraft sent)
),
routes_rows AS (
    SELECT *, concat_ws(',',
        if(airline_id IS NULL, 'airline_id', NULL), if(origin_airport_id IS NULL, 'origin_airport_id', NULL),
        if(dest_airport_id IS NULL, 'dest_airport_id', NULL), if(distance_km IS NULL, 'distance_km', NULL),
        if(typical_duration_min IS NULL, 'typical_duration_min', NULL),
        if(is_international IS NULL, 'is_international', NULL),
        if(created_at IS NULL, 'created_at', NULL), if(updated_at IS NULL, 'updated_at', NULL)) AS faults
    FROM (
        SELECT route_id, al_id AS airline_id, orig_id AS origin_airport_id, dest_id AS dest_airport_id,
            read_number(dist_km) AS distance_km, read_whole(block_min) AS typical_duration_min,
            read_flag(intl_flag) AS is_international,
            read_time(created_at) AS created_at, read_time(updated_at) AS updated_at,
            source_system, ingestion_timestamp, batch_id, file_name, extract_date, sent
        FROM mdm_routes sent)
),
customers_rows AS (
    SELECT *, concat_ws(',',
        if(first_name IS NULL, 'first_name', NULL), if(last_name IS NULL, 'last_name', NULL),
        if(email IS NULL, 'email', NULL), if(phone IS NULL, 'phone', NULL),
        if(date_of_birth IS NULL, 'date_of_birth', NULL), if(nationality IS NULL, 'nationality', NULL),
        if(loyalty_tier IN ('standard', 'silver', 'gold', 'platinum'), NULL, 'loyalty_tier'),
        if(created_at IS NULL, 'created_at', NULL), if(updated_at IS NULL, 'updated_at', NULL)) AS faults
    FROM (
        SELECT customer_id, read_trim(first_name) AS first_name, read_trim(last_name) AS last_name,
            read_lower(email) AS email, read_phone(phone) AS phone, read_day(dob) AS date_of_birth,
            read_text(nationality) AS nationality, read_lower(loyalty_tier) AS loyalty_tier,
            read_time(created_at) AS created_at, read_time(updated_at) AS updated_at,
            source_system, ingestion_timestamp, batch_id, file_name, extract_date, sent
        FROM crm_customers sent)
),
schedule_rows AS (
    SELECT *, concat_ws(',',
        if(flight_number IS NULL, 'flight_number', NULL), if(airline_id IS NULL, 'airline_id', NULL),
        if(aircraft_id IS NULL, 'aircraft_id', NULL), if(route_id IS NULL, 'route_id', NULL),
        if(origin_airport_id IS NULL, 'origin_airport_id', NULL),
        if(dest_airport_id IS NULL, 'dest_airport_id', NULL),
        if(scheduled_departure_ts IS NULL, 'scheduled_departure_ts', NULL),
        if(scheduled_arrival_ts IS NULL, 'scheduled_arrival_ts', NULL),
        if(status IN ('arrived', 'delayed', 'cancelled', 'diverted'), NULL, 'status'),
        if(delay_minutes IS NULL, 'delay_minutes', NULL),
        if(cancellation_reason NOT IN ('weather', 'mechanical', 'crew', 'atc', 'security', 'other'),
            'cancellation_reason', NULL),
        if(distance_km IS NULL, 'distance_km', NULL),
        if(created_at IS NULL, 'created_at', NULL), if(updated_at IS NULL, 'updated_at', NULL)) AS faults
    FROM (
        SELECT flight_id, read_text(flight_no) AS flight_number, carrier_id AS airline_id,
            tail_ac_id AS aircraft_id, route_id, orig_airport_id AS origin_airport_id, dest_airport_id,
            skd_dep_utc AS scheduled_departure_ts, skd_arr_utc AS scheduled_arrival_ts,
            act_dep_utc AS actual_departure_ts, act_arr_utc AS actual_arrival_ts, read_lower(flt_status) AS status,
            delay_min AS delay_minutes, read_lower(cxl_reason) AS cancellation_reason,
            read_finite(dist_km) AS distance_km, created_ts AS created_at, updated_ts AS updated_at,
            source_system, ingestion_timestamp, batch_id, file_name, extract_date, sent, is_reschedule
        FROM (
            SELECT *, sent, false AS is_reschedule FROM fos_flights sent
            UNION ALL SELECT *, sent, true FROM fos_reschedules sent))
),
flights_rows AS (SELECT * EXCLUDE (is_reschedule) FROM schedule_rows WHERE NOT is_reschedule),
schedule_clean AS (
    SELECT DISTINCT ON (flight_id) * FROM schedule_rows WHERE faults = ''
    ORDER BY updated_at DESC, ingestion_timestamp DESC, batch_id DESC, is_reschedule DESC
),
bookings_rows AS (
    SELECT *, concat_ws(',',
        if(booking_ref IS NULL, 'booking_ref', NULL), if(customer_id IS NULL, 'customer_id', NULL),
        if(flight_id IS NULL, 'flight_id', NULL), if(booking_ts IS NULL, 'booking_ts', NULL),
        if(cabin_class IN ('economy', 'premium_economy', 'business', 'first'), NULL, 'cabin_class'),
        if(seat_number IS NULL, 'seat_number', NULL), if(fare_amount IS NULL, 'fare_amount', NULL),
        if(booking_status IN ('confirmed', 'checked_in', 'no_show', 'cancelled', 'refunded'), NULL, 'booking_status'),
        if(created_at IS NULL, 'created_at', NULL), if(updated_at IS NULL, 'updated_at', NULL)) AS faults
    FROM (
        SELECT booking_id, read_trim(pnr) AS booking_ref, pax_id AS customer_id, flt_id AS flight_id,
            read_time(booked_at) AS booking_ts, read_lower(cabin) AS cabin_class, read_text(seat) AS seat_number,
            read_fare(fare_usd) AS fare_amount, read_lower(pnr_status) AS booking_status,
            read_time(created_at) AS created_at, read_time(updated_at) AS updated_at,
            source_system, ingestion_timestamp, batch_id, file_name, extract_date, sent
        FROM pss_bookings sent)
),
payments_rows AS (
    SELECT *, concat_ws(',',
        if(booking_id IS NULL, 'booking_id', NULL), if(payment_ts IS NULL, 'payment_ts', NULL),
        if(amount IS NULL, 'amount', NULL), if(currency IS NULL, 'currency', NULL),
        if(method IN ('card', 'wallet', 'miles', 'bank_transfer'), NULL, 'method'),
        if(status IN ('captured', 'failed', 'refunded', 'pending'), NULL, 'status'),
        if(transaction_ref IS NULL, 'transaction_ref', NULL),
        if(created_at IS NULL, 'created_at', NULL), if(updated_at IS NULL, 'updated_at', NULL)) AS faults
    FROM (
        SELECT payment_id, booking_id, read_time(paid_at) AS payment_ts, read_number(amount) AS amount,
            read_upper(currency) AS currency, read_lower(pay_method) AS method, read_lower(status) AS status,
            read_text(txn_ref) AS transaction_ref,
            read_time(created_at) AS created_at, read_time(updated_at) AS updated_at,
            source_system, ingestion_timestamp, batch_id, file_name, extract_date, sent
        FROM pay_settlements sent)
),
baggage_rows AS (
    SELECT *, concat_ws(',',
        if(booking_id IS NULL, 'booking_id', NULL), if(tag_number IS NULL, 'tag_number', NULL),
        if(piece_count IS NULL, 'piece_count', NULL), if(weight_kg IS NULL, 'weight_kg', NULL),
        if(status IN ('checked', 'loaded', 'claimed', 'delayed', 'lost'), NULL, 'status'),
        if(created_at IS NULL, 'created_at', NULL), if(updated_at IS NULL, 'updated_at', NULL)) AS faults
    FROM (
        SELECT bag_id AS baggage_id, pnr_booking_id AS booking_id, read_text(bag_tag) AS tag_number,
            pieces AS piece_count, read_finite(weight_kg) AS weight_kg, read_lower(bag_status) AS status,
            read_time(created_at) AS created_at, read_time(updated_at) AS updated_at,
            source_system, ingestion_timestamp, batch_id, file_name, extract_date, sent
        FROM fos_baggage sent)
),
feedback_rows AS (
    SELECT *, concat_ws(',',
        if(customer_id IS NULL, 'customer_id', NULL), if(flight_id IS NULL, 'flight_id', NULL),
        if(booking_id IS NULL, 'booking_id', NULL), if(rating BETWEEN 1 AND 5, NULL, 'rating'),
        if(nps_score BETWEEN 0 AND 10, NULL, 'nps_score'), if(submitted_ts IS NULL, 'submitted_ts', NULL),
        if(created_at IS NULL, 'created_at', NULL), if(updated_at IS NULL, 'updated_at', NULL)) AS faults
    FROM (
        SELECT feedback_id, customer_id, flight_id, booking_id, rating, nps AS nps_score,
            read_text(comments) AS comments, read_time(submitted_at) AS submitted_ts,
            read_time(created_at) AS created_at, read_time(updated_at) AS updated_at,
            source_system, ingestion_timestamp, batch_id, file_name, extract_date, sent
        FROM crm_feedback sent)
),
airlines_current AS (
    SELECT DISTINCT ON (airline_id) * FROM airlines_rows
    ORDER BY updated_at DESC NULLS LAST, ingestion_timestamp DESC, batch_id DESC
),
airlines_clean AS (
    SELECT DISTINCT ON (airline_id) * FROM airlines_rows WHERE faults = ''
    ORDER BY updated_at DESC, ingestion_timestamp DESC, batch_id DESC
),
airports_current AS (
    SELECT DISTINCT ON (airport_id) * FROM airports_rows
    ORDER BY updated_at DESC NULLS LAST, ingestion_timestamp DESC, batch_id DESC
),
airports_clean AS (
    SELECT DISTINCT ON (airport_id) * FROM airports_rows WHERE faults = ''
    ORDER BY updated_at DESC, ingestion_timestamp DESC, batch_id DESC
),
aircraft_current AS (
    SELECT DISTINCT ON (aircraft_id) * FROM aircraft_rows
    ORDER BY updated_at DESC NULLS LAST, ingestion_timestamp DESC, batch_id DESC
),
aircraft_clean AS (
    SELECT DISTINCT ON (aircraft_id) * FROM aircraft_rows WHERE faults = ''
    ORDER BY updated_at DESC, ingestion_timestamp DESC, batch_id DESC
),
routes_current AS (
    SELECT DISTINCT ON (route_id) * FROM routes_rows
    ORDER BY updated_at DESC NULLS LAST, ingestion_timestamp DESC, batch_id DESC
),
routes_clean AS (
    SELECT DISTINCT ON (route_id) * FROM routes_rows WHERE faults = ''
    ORDER BY updated_at DESC, ingestion_timestamp DESC, batch_id DESC
),
customers_current AS (
    SELECT DISTINCT ON (customer_id) * FROM customers_rows
    ORDER BY updated_at DESC NULLS LAST, ingestion_timestamp DESC, batch_id DESC
),
customers_clean AS (
    SELECT DISTINCT ON (customer_id) * FROM customers_rows WHERE faults = ''
    ORDER BY updated_at DESC, ingestion_timestamp DESC, batch_id DESC
),
flights_current AS (
    SELECT DISTINCT ON (flight_id) * FROM flights_rows
    ORDER BY updated_at DESC NULLS LAST, ingestion_timestamp DESC, batch_id DESC
),
flights_clean AS (
    SELECT DISTINCT ON (flight_id) * FROM flights_rows WHERE faults = ''
    ORDER BY updated_at DESC, ingestion_timestamp DESC, batch_id DESC
),
bookings_current AS (
    SELECT DISTINCT ON (booking_id) * FROM bookings_rows
    ORDER BY updated_at DESC NULLS LAST, ingestion_timestamp DESC, batch_id DESC
),
bookings_clean AS (
    SELECT DISTINCT ON (booking_id) * FROM bookings_rows WHERE faults = ''
    ORDER BY updated_at DESC, ingestion_timestamp DESC, batch_id DESC
),
payments_current AS (
    SELECT DISTINCT ON (payment_id) * FROM payments_rows
    ORDER BY updated_at DESC NULLS LAST, ingestion_timestamp DESC, batch_id DESC
),
payments_clean AS (
    SELECT DISTINCT ON (payment_id) * FROM payments_rows WHERE faults = ''
    ORDER BY updated_at DESC, ingestion_timestamp DESC, batch_id DESC
),
baggage_current AS (
    SELECT DISTINCT ON (baggage_id) * FROM baggage_rows
    ORDER BY updated_at DESC NULLS LAST, ingestion_timestamp DESC, batch_id DESC
),
baggage_clean AS (
    SELECT DISTINCT ON (baggage_id) * FROM baggage_rows WHERE faults = ''
    ORDER BY updated_at DESC, ingestion_timestamp DESC, batch_id DESC
),
feedback_current AS (
    SELECT DISTINCT ON (feedback_id) * FROM feedback_rows
    ORDER BY updated_at DESC NULLS LAST, ingestion_timestamp DESC, batch_id DESC
),
feedback_clean AS (
    SELECT DISTINCT ON (feedback_id) * FROM feedback_rows WHERE faults = ''
    ORDER BY updated_at DESC, ingestion_timestamp DESC, batch_id DESC
),
-- The rows of all ten entities under the columns they have in common.
all_rows AS (
    SELECT entity, id_column, id, created_at, updated_at, faults,
        source_system, ingestion_timestamp, batch_id, file_name, extract_date
    FROM (
        SELECT 'airlines' AS entity, 'airline_id' AS id_column, airline_id AS id, * EXCLUDE (sent) FROM airlines_rows
        UNION ALL BY NAME
        SELECT 'airports' AS entity, 'airport_id' AS id_column, airport_id AS id, * EXCLUDE (sent) FROM airports_rows
        UNION ALL BY NAME
        SELECT 'aircraft' AS entity, 'aircraft_id' AS id_column, aircraft_id AS id, * EXCLUDE (sent) FROM aircraft_rows
        UNION ALL BY NAME
        SELECT 'routes' AS entity, 'route_id' AS id_column, route_id AS id, * EXCLUDE (sent) FROM routes_rows
        UNION ALL BY NAME
        SELECT 'customers' AS entity, 'customer_id' AS id_column, customer_id AS id, * EXCLUDE (sent)
        FROM customers_rows
        UNION ALL BY NAME
        SELECT 'flights' AS entity, 'flight_id' AS id_column, flight_id AS id, * EXCLUDE (sent) FROM flights_rows
        UNION ALL BY NAME
        SELECT 'bookings' AS entity, 'booking_id' AS id_column, booking_id AS id, * EXCLUDE (sent) FROM bookings_rows
        UNION ALL BY NAME
        SELECT 'payments' AS entity, 'payment_id' AS id_column, payment_id AS id, * EXCLUDE (sent) FROM payments_rows
        UNION ALL BY NAME
        SELECT 'baggage' AS entity, 'baggage_id' AS id_column, baggage_id AS id, * EXCLUDE (sent) FROM baggage_rows
        UNION ALL BY NAME
        SELECT 'customer_feedback' AS entity, 'feedback_id' AS id_column, feedback_id AS id, * EXCLUDE (sent)
        FROM feedback_rows)
),
all_current AS (
    SELECT DISTINCT ON (entity, id) * FROM all_rows
    ORDER BY updated_at DESC NULLS LAST, ingestion_timestamp DESC, batch_id DESC
),
all_clean AS (
    SELECT DISTINCT ON (entity, id) * FROM all_rows WHERE faults = ''
    ORDER BY updated_at DESC, ingestion_timestamp DESC, batch_id DESC
),
-- One row per delivery and foreign key, with the key's place among its entity's keys.
all_links AS (
    SELECT DISTINCT entity, id, batch_id, link[1] AS place, link[2] AS column_name, link[3] AS parent,
        link[4] AS parent_id
    FROM (
        SELECT 'aircraft' AS entity, aircraft_id AS id, batch_id, (1, 'airline_id', 'airlines', airline_id) AS link
        FROM aircraft_rows
        UNION ALL
        SELECT 'routes', route_id, batch_id, unnest([(1, 'airline_id', 'airlines', airline_id),
            (2, 'origin_airport_id', 'airports', origin_airport_id),
            (3, 'dest_airport_id', 'airports', dest_airport_id)])
        FROM routes_rows
        UNION ALL
        SELECT 'flights', flight_id, batch_id, unnest([(1, 'airline_id', 'airlines', airline_id),
            (2, 'aircraft_id', 'aircraft', aircraft_id), (3, 'route_id', 'routes', route_id),
            (4, 'origin_airport_id', 'airports', origin_airport_id),
            (5, 'dest_airport_id', 'airports', dest_airport_id)])
        FROM flights_rows
        UNION ALL
        SELECT 'bookings', booking_id, batch_id,
            unnest([(1, 'customer_id', 'customers', customer_id), (2, 'flight_id', 'flights', flight_id)])
        FROM bookings_rows
        UNION ALL
        SELECT 'payments', payment_id, batch_id, (1, 'booking_id', 'bookings', booking_id) FROM payments_rows
        UNION ALL
        SELECT 'baggage', baggage_id, batch_id, (1, 'booking_id', 'bookings', booking_id) FROM baggage_rows
        UNION ALL
        SELECT 'customer_feedback', feedback_id, batch_id, unnest([(1, 'customer_id', 'customers', customer_id),
            (2, 'flight_id', 'flights', flight_id), (3, 'booking_id', 'bookings', booking_id)])
        FROM feedback_rows)
),
dangling_links AS (
    SELECT l.* FROM all_links l ANTI JOIN all_rows p ON p.entity = l.parent AND p.id = l.parent_id
    WHERE parent_id IS NOT NULL
),
customer_moments AS (
    SELECT DISTINCT ON (customer_id, updated_at) * FROM customers_rows WHERE faults = ''
    ORDER BY ingestion_timestamp DESC, batch_id DESC
),
customer_versions AS (
    SELECT row_number() OVER (ORDER BY customer_id, updated_at) AS customer_sk, customer_id,
        (row_number() OVER life)::INTEGER AS version_no, loyalty_tier, email, phone,
        updated_at AS valid_from, lead(updated_at) OVER life AS valid_to
    FROM (
        SELECT * FROM customer_moments
        QUALIFY [loyalty_tier, email, phone] IS DISTINCT FROM
            lag([loyalty_tier, email, phone]) OVER (PARTITION BY customer_id ORDER BY updated_at))
    WINDOW life AS (PARTITION BY customer_id ORDER BY updated_at)
)
