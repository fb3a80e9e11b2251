WITH incomplete AS (
    -- Rows with a null in a coded column that is not optional; a fault in any uncoded column is a null anyway.
    SELECT 'airlines' AS entity, airline_id AS id, batch_id FROM airlines_rows WHERE status IS NULL
    UNION SELECT 'aircraft', aircraft_id, batch_id FROM aircraft_rows WHERE status IS NULL
    UNION SELECT 'customers', customer_id, batch_id FROM customers_rows WHERE loyalty_tier IS NULL
    UNION SELECT 'flights', flight_id, batch_id FROM flights_rows WHERE status IS NULL
    UNION SELECT 'bookings', booking_id, batch_id FROM bookings_rows WHERE cabin_class IS NULL OR booking_status IS NULL
    UNION SELECT 'payments', payment_id, batch_id FROM payments_rows WHERE method IS NULL OR status IS NULL
    UNION SELECT 'baggage', baggage_id, batch_id FROM baggage_rows WHERE status IS NULL
    UNION SELECT 'customer_feedback', feedback_id, batch_id FROM feedback_rows WHERE rating IS NULL OR nps_score IS NULL
    UNION SELECT entity, id, batch_id FROM all_rows WHERE faults != '' AND NOT list_has_all(
        ['status', 'loyalty_tier', 'cancellation_reason', 'cabin_class', 'booking_status', 'method', 'rating',
            'nps_score'], string_split(faults, ','))
),
judged AS (
    SELECT r.*, CASE
        WHEN row_number() OVER (PARTITION BY entity, id, batch_id) > 1 THEN 'duplicate'
        WHEN i.id IS NOT NULL THEN 'incomplete'
        WHEN faults != '' THEN 'out_of_domain'
        WHEN o.id IS NOT NULL THEN 'orphan'
    END AS failure
    FROM all_rows r
    LEFT JOIN incomplete i USING (entity, id, batch_id)
    LEFT JOIN (SELECT DISTINCT entity, id, batch_id FROM dangling_links) o USING (entity, id, batch_id)
)
SELECT entity, extract_date, coalesce(failure, if(age = 1, 'accepted', 'superseded')) AS outcome, count(*) AS row_count
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY entity, id, failure ORDER BY updated_at DESC, ingestion_timestamp DESC, batch_id DESC) AS age
    FROM judged)
GROUP BY ALL
