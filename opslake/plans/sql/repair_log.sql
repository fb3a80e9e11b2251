SELECT DISTINCT entity, record_id, batch_id, cell[1] AS column_name, cell[2] AS repair, cell[3] AS raw_value,
    cell[4] AS repaired_value
FROM (
    SELECT 'airlines' AS entity, airline_id AS record_id, batch_id, unnest([
        ['iata_code', 'trim', sent.iata, iata_code], ['icao_code', 'trim', sent.icao, icao_code],
        ['airline_name', 'trim', sent.airline_name, airline_name], ['status', 'lower', sent.status, status]]) AS cell
    FROM airlines_rows
    UNION ALL
    SELECT 'airports', airport_id, batch_id, unnest([
        ['iata_code', 'trim', sent.iata, iata_code], ['icao_code', 'trim', sent.icao, icao_code]])
    FROM airports_rows
    UNION ALL
    SELECT 'customers', customer_id, batch_id, unnest([
        ['first_name', 'trim', sent.first_name, first_name], ['last_name', 'trim', sent.last_name, last_name],
        ['email', 'lower', sent.email, email], ['phone', 'phone', sent.phone, phone],
        ['date_of_birth', 'day', sent.dob, date_of_birth::VARCHAR],
        ['loyalty_tier', 'lower', sent.loyalty_tier, loyalty_tier]])
    FROM customers_rows
    UNION ALL
    SELECT 'flights', flight_id, batch_id, unnest([
        ['status', 'lower', sent.flt_status, status],
        ['cancellation_reason', 'lower', sent.cxl_reason, cancellation_reason]])
    FROM flights_rows
    UNION ALL
    SELECT 'bookings', booking_id, batch_id, unnest([
        ['booking_ref', 'trim', sent.pnr, booking_ref], ['cabin_class', 'lower', sent.cabin, cabin_class],
        ['booking_status', 'lower', sent.pnr_status, booking_status]])
    FROM bookings_rows
    UNION ALL
    SELECT 'payments', payment_id, batch_id, unnest([
        ['currency', 'upper', sent.currency, currency], ['method', 'lower', sent.pay_method, method],
        ['status', 'lower', sent.status, status]])
    FROM payments_rows
    UNION ALL
    SELECT 'baggage', baggage_id, batch_id, ['status', 'lower', sent.bag_status, status] FROM baggage_rows)
WHERE cell[3] != cell[4]
