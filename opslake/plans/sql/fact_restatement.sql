WITH states (is_new, last_day) AS (VALUES (false, DATE '2026-08-25'), (true, DATE '9999-12-31')),
loaded AS (SELECT entity, id FROM all_rows WHERE faults = '' AND extract_date <= DATE '2026-08-25'),
flights AS (
    SELECT DISTINCT ON (is_new, flight_id) *
    FROM schedule_rows JOIN states ON extract_date <= last_day WHERE faults = ''
    ORDER BY updated_at DESC, ingestion_timestamp DESC, batch_id DESC, is_reschedule DESC
),
loaded_flights AS (
    SELECT flight_id FROM flights
    WHERE NOT is_new AND airline_id IN (SELECT id FROM loaded WHERE entity = 'airlines')
        AND aircraft_id IN (SELECT id FROM loaded WHERE entity = 'aircraft')
        AND route_id IN (SELECT id FROM loaded WHERE entity = 'routes')
        AND origin_airport_id IN (SELECT id FROM loaded WHERE entity = 'airports')
        AND dest_airport_id IN (SELECT id FROM loaded WHERE entity = 'airports')
),
moments AS (
    SELECT DISTINCT ON (is_new, customer_id, updated_at) *
    FROM customers_rows JOIN states ON extract_date <= last_day WHERE faults = ''
    ORDER BY ingestion_timestamp DESC, batch_id DESC
),
versions AS (
    SELECT is_new, customer_id, row_number() OVER life AS version_no, loyalty_tier, updated_at AS valid_from,
        lead(updated_at) OVER life AS valid_to
    FROM (
        SELECT * FROM moments
        QUALIFY [loyalty_tier, email, phone] IS DISTINCT FROM
            lag([loyalty_tier, email, phone]) OVER (PARTITION BY is_new, customer_id ORDER BY updated_at))
    WINDOW life AS (PARTITION BY is_new, customer_id ORDER BY updated_at)
),
bookings AS (
    SELECT DISTINCT ON (booking_id) * FROM bookings_rows WHERE faults = '' AND extract_date <= DATE '2026-08-25'
    ORDER BY updated_at DESC, ingestion_timestamp DESC, batch_id DESC
),
cells AS (
    SELECT is_new, 'fact_flight' AS table_name, flight_id AS record_id,
        unnest(['departure_date_key', 'arrival_date_key', 'scheduled_minutes']) AS column_name,
        unnest([utc_day_key(scheduled_departure_ts), utc_day_key(scheduled_arrival_ts),
            floor((epoch_us(scheduled_arrival_ts) - epoch_us(scheduled_departure_ts)) / 6e7)::BIGINT])::VARCHAR AS cell
    FROM flights SEMI JOIN loaded_flights USING (flight_id)
    UNION ALL
    SELECT is_new, 'fact_booking', booking_id,
        unnest(['route_id', 'departure_date_key', 'lead_days', 'customer_version', 'loyalty_tier']),
        unnest([route_id::VARCHAR, utc_day_key(scheduled_departure_ts)::VARCHAR,
            (utc_day(scheduled_departure_ts) - utc_day(booking_ts))::VARCHAR, version_no::VARCHAR, loyalty_tier])
    FROM bookings JOIN flights USING (flight_id) JOIN versions USING (is_new, customer_id)
    WHERE (version_no = 1 OR valid_from <= booking_ts) AND (valid_to IS NULL OR booking_ts < valid_to)
)
SELECT table_name, record_id, column_name,
    if(column_name IN ('customer_version', 'loyalty_tier'), 'customer', 'flight') AS cause,
    any_value(cell) FILTER (NOT is_new) AS old_value, any_value(cell) FILTER (is_new) AS new_value
FROM cells GROUP BY ALL HAVING old_value != new_value
