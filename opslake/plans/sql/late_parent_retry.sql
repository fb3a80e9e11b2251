WITH arrivals AS (
    SELECT DISTINCT ON (booking_id) booking_id, customer_id, flight_id, extract_date AS arrived_on
    FROM bookings_rows WHERE faults = ''
    ORDER BY extract_date, updated_at DESC, ingestion_timestamp DESC, batch_id DESC
)
SELECT arrivals.*,
    CASE WHEN customer_since <= arrived_on THEN 'flight' WHEN flight_since <= arrived_on THEN 'customer' ELSE 'both' END
        AS waiting_for,
    if(customer_since IS NULL OR flight_since IS NULL, NULL, greatest(customer_since, flight_since)) AS released_on,
    (released_on - arrived_on)::INTEGER AS wait_days
FROM arrivals
LEFT JOIN (SELECT customer_id, min(extract_date) AS customer_since FROM crm_customers GROUP BY ALL) USING (customer_id)
LEFT JOIN (SELECT flight_id, min(extract_date) AS flight_since FROM fos_flights GROUP BY ALL) USING (flight_id)
WHERE (customer_since <= arrived_on AND flight_since <= arrived_on) IS NOT TRUE
