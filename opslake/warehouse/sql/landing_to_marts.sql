WITH counted AS (
    SELECT DISTINCT ON (site, entity, extract_date) file_path, extract_date,
        verdict IN ('unreadable', 'count_mismatch') AS refused
    FROM opened_files ORDER BY landed_at DESC, file_path DESC
),
days AS (SELECT DISTINCT extract_date AS day FROM counted),
-- All rows in one shape, with the columns that the totals depend on. `turn` breaks ties in updated_at.
taken AS (
    SELECT *, extract_date AS since, 'landed ' || extract_date AS turn
    FROM (
        SELECT DISTINCT ON (entity, extract_date, id) entity, extract_date, id, updated_at,
            read_text(record ->> 'region') AS region,
            [lower(record ->> 'LoyaltyTier'), lower(record ->> 'Email'), read_phone(record ->> 'Phone')] AS tracked,
            read_whole(record ->> 'PAX_ID') AS customer_id, read_whole(record ->> 'FLT_ID') AS flight_id,
            read_whole(record ->> 'bookingId') AS booking_id,
            coalesce(read_time(record ->> 'BOOKED_AT'), read_time(record ->> 'paidAt')) AS moment,
            coalesce(lower(record ->> 'CABIN'), upper(record ->> 'currency') || ' ' || lower(record ->> 'method')) AS kind,
            lower(coalesce(record ->> 'PNR_STATUS', record ->> 'status')) AS status,
            coalesce(read_fare(record ->> 'FARE_USD'), read_number(record ->> 'amount')) AS amount
        FROM judged_records SEMI JOIN (FROM counted WHERE NOT refused) USING (file_path)
        WHERE is_valid ORDER BY updated_at DESC, file_path DESC, record_no DESC)
    UNION ALL BY NAME
    SELECT entity, id, updated_at, region, tracked, customer_id, flight_id, booking_id, moment, kind, status, amount,
        DATE '0001-01-01' AS since, ingestion_timestamp || ' ' || batch_id AS turn
    FROM (
        SELECT 'airlines' AS entity, airline_id AS id, * EXCLUDE (sent) FROM airlines_rows
        UNION ALL BY NAME SELECT 'airports' AS entity, airport_id AS id, * EXCLUDE (sent) FROM airports_rows
        UNION ALL BY NAME SELECT 'aircraft' AS entity, aircraft_id AS id, * EXCLUDE (sent) FROM aircraft_rows
        UNION ALL BY NAME SELECT 'routes' AS entity, route_id AS id, * EXCLUDE (sent) FROM routes_rows
        UNION ALL BY NAME
        SELECT 'customers' AS entity, customer_id AS id, [loyalty_tier, email, phone] AS tracked, * EXCLUDE (sent)
        FROM customers_rows
        UNION ALL BY NAME
        SELECT 'bookings' AS entity, booking_id AS id, booking_ts AS moment, cabin_class AS kind,
            booking_status AS status, fare_amount AS amount, * EXCLUDE (sent)
        FROM bookings_rows
        UNION ALL BY NAME
        SELECT 'payments' AS entity, payment_id AS id, payment_ts AS moment, currency || ' ' || method AS kind,
            * EXCLUDE (sent)
        FROM payments_rows)
    WHERE faults = ''
),
moments AS (SELECT DISTINCT ON (day, entity, id, updated_at) * FROM taken JOIN days ON since <= day ORDER BY turn DESC),
clean AS (SELECT DISTINCT ON (day, entity, id) * FROM moments ORDER BY updated_at DESC),
flights AS (SELECT day, f.* FROM flights_clean f JOIN days ON true),
bookings AS (FROM clean WHERE entity = 'bookings'),
payments AS (FROM clean WHERE entity = 'payments'),
table_rows (day, table_name, measure) AS (
    SELECT day, 'dim_' || rtrim(entity, 's'), NULL::DOUBLE FROM clean
    WHERE entity IN ('airlines', 'airports', 'aircraft', 'routes')
    UNION ALL
    SELECT day, 'dim_customer', NULL FROM moments WHERE entity = 'customers'
    QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY day, id ORDER BY updated_at)
    UNION ALL
    SELECT day, 'fact_flight', delay_minutes
    FROM (
        SELECT day, flight_id AS fact_id, delay_minutes,
            unnest(['airlines', 'aircraft', 'routes', 'airports', 'airports']) AS entity,
            unnest([airline_id, aircraft_id, route_id, origin_airport_id, dest_airport_id]) AS id
        FROM flights)
    SEMI JOIN clean USING (day, entity, id) GROUP BY day, fact_id, delay_minutes HAVING count(*) = 5
    UNION ALL
    SELECT day, 'fact_booking', amount FROM bookings SEMI JOIN flights_clean USING (flight_id)
    SEMI JOIN (SELECT day, id AS customer_id FROM clean WHERE entity = 'customers') USING (day, customer_id)
    UNION ALL
    SELECT day, 'fact_revenue', amount FROM payments
    SEMI JOIN (SELECT day, id AS booking_id FROM bookings) USING (day, booking_id)
    UNION ALL
    SELECT day, 'mart_delay', count(*) FILTER (status != 'cancelled' AND delay_minutes >= 15) FROM flights
    GROUP BY day, airline_id, utc_month(scheduled_departure_ts)
    UNION ALL
    SELECT f.day, 'mart_cancellation', count(b.id)
    FROM flights f LEFT JOIN bookings b ON b.day = f.day AND b.flight_id = f.flight_id
    LEFT JOIN clean a ON a.day = f.day AND a.entity = 'airports' AND a.id = f.origin_airport_id
    WHERE f.status = 'cancelled'
    GROUP BY f.day, coalesce(a.region, 'unknown'), utc_month(scheduled_departure_ts), cancellation_reason
    UNION ALL
    SELECT day, 'mart_booking', sum(amount) FILTER (b.status NOT IN ('cancelled', 'refunded'))
    FROM bookings b JOIN flights_clean USING (flight_id) GROUP BY day, route_id, kind, utc_day(moment)
    UNION ALL
    SELECT day, 'mart_revenue', sum(amount) FILTER (status = 'captured') FROM payments GROUP BY day, kind, utc_day(moment)
)
SELECT day AS extract_date, table_name, count(table_rows.day) AS row_count,
    if(table_name LIKE 'dim%', NULL, coalesce(sum(measure), 0)) AS control_total
FROM (
    SELECT day, unnest(['dim_airline', 'dim_airport', 'dim_aircraft', 'dim_route', 'dim_customer', 'fact_flight',
        'fact_booking', 'fact_revenue', 'mart_delay', 'mart_cancellation', 'mart_booking', 'mart_revenue']) AS table_name
    FROM days)
LEFT JOIN table_rows USING (day, table_name) GROUP BY day, table_name
