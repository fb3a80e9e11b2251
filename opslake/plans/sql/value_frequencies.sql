SELECT entity, column_name, coalesce(value, '') AS value_text, count(*) AS row_count,
    count(*) / sum(count(*)) OVER same AS share, (rank() OVER (same ORDER BY count(*) DESC))::INTEGER AS frequency_rank
FROM (
    SELECT 'airlines' AS entity, 'status' AS column_name, status AS value FROM airlines_current
    UNION ALL SELECT 'aircraft', 'status', status FROM aircraft_current
    UNION ALL SELECT 'customers', 'loyalty_tier', loyalty_tier FROM customers_current
    UNION ALL SELECT 'flights', 'status', status FROM flights_current
    UNION ALL SELECT 'flights', 'cancellation_reason', cancellation_reason FROM flights_current
    UNION ALL SELECT 'bookings', 'cabin_class', cabin_class FROM bookings_current
    UNION ALL SELECT 'bookings', 'booking_status', booking_status FROM bookings_current
    UNION ALL SELECT 'payments', 'method', method FROM payments_current
    UNION ALL SELECT 'payments', 'status', status FROM payments_current
    UNION ALL SELECT 'baggage', 'status', status FROM baggage_current
    UNION ALL SELECT 'customer_feedback', 'rating', rating::VARCHAR FROM feedback_current
    UNION ALL SELECT 'customer_feedback', 'nps_score', nps_score::VARCHAR FROM feedback_current)
GROUP BY entity, column_name, value
WINDOW same AS (PARTITION BY entity, column_name)
