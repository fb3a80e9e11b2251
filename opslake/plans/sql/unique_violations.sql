SELECT entity, column_name, value_text, count(*) AS row_count, min(id) AS first_id
FROM (
    SELECT 'airlines' AS entity, 'iata_code' AS column_name, iata_code AS value_text, airline_id AS id
    FROM airlines_current
    UNION ALL SELECT 'airlines', 'icao_code', icao_code, airline_id FROM airlines_current
    UNION ALL SELECT 'airports', 'iata_code', iata_code, airport_id FROM airports_current
    UNION ALL SELECT 'airports', 'icao_code', icao_code, airport_id FROM airports_current
    UNION ALL SELECT 'aircraft', 'tail_number', tail_number, aircraft_id FROM aircraft_current
    UNION ALL SELECT 'customers', 'email', email, customer_id FROM customers_current
    UNION ALL SELECT 'bookings', 'booking_ref', booking_ref, booking_id FROM bookings_current
    UNION ALL SELECT 'payments', 'transaction_ref', transaction_ref, payment_id FROM payments_current
    UNION ALL SELECT 'baggage', 'tag_number', tag_number, baggage_id FROM baggage_current)
WHERE value_text IS NOT NULL
GROUP BY ALL HAVING count(*) > 1
UNION ALL
SELECT entity, id_column, id::VARCHAR, max(copies), id
FROM (SELECT entity, id_column, id, batch_id, count(*) AS copies FROM all_rows GROUP BY ALL)
WHERE copies > 1
GROUP BY ALL
