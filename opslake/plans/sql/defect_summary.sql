SELECT entity, extract_date, defect, count(*) AS row_count
FROM (
    SELECT 'airlines' AS entity, extract_date, if(iata LIKE '% ', 'iata_trailing_space', NULL) AS defect
    FROM mdm_airlines
    UNION ALL
    SELECT 'airports', extract_date, if(iata LIKE '% ', 'iata_trailing_space', NULL) FROM mdm_airports
    UNION ALL
    SELECT 'routes', extract_date, if(regexp_matches(intl_flag, '[^ ]'), NULL, 'blank_intl_flag') FROM mdm_routes
    UNION ALL
    SELECT 'customers', extract_date, unnest([
        if(email != '', NULL, 'null_email'),
        if(phone LIKE '%-%', 'phone_with_dashes', NULL),
        if(regexp_full_match(dob, '\d\d/\d\d/\d{4}'), 'dob_us_date_format', NULL),
        if(email != '' AND holders > 1, 'duplicate_email', NULL)])
    FROM (SELECT *, count(DISTINCT customer_id) OVER (PARTITION BY lower(email)) AS holders FROM crm_customers)
    UNION ALL
    SELECT 'flights', extract_date, unnest([
        if(lower(flt_status) = 'delayed' AND delay_min = 0, 'delayed_status_with_zero_delay', NULL),
        if(lower(flt_status) = 'arrived' AND act_dep_utc IS NULL, 'arrived_flight_null_actual_departure', NULL),
        if(lower(flt_status) != flt_status, 'mixed_case_flight_status', NULL)])
    FROM fos_flights
    UNION ALL
    SELECT 'bookings', extract_date, unnest([
        if(lower(pnr_status) != pnr_status, 'mixed_case_pnr_status', NULL),
        if(regexp_matches(pnr, '[ \t]$'), 'pnr_trailing_whitespace', NULL),
        if(fare_usd LIKE '$%', 'fare_prefixed_with_dollar_sign', NULL),
        if(pax_id IS NOT NULL AND pax_id NOT IN (SELECT customer_id FROM crm_customers), 'orphan_passenger_id', NULL),
        if(copy_no > 1, 'duplicate_booking_rows', NULL)])
    FROM (SELECT *, row_number() OVER (PARTITION BY booking_id, batch_id) AS copy_no FROM pss_bookings)
    UNION ALL
    SELECT 'payments', extract_date, unnest([
        if(upper(currency) != currency, 'lowercase_currency', NULL),
        if(txn_ref != '', NULL, 'missing_transaction_ref')])
    FROM pay_settlements
    UNION ALL
    SELECT 'baggage', extract_date, unnest([
        if(pieces IS NULL, 'null_piece_count', NULL),
        if(station_code IS NULL, NULL, 'undeclared_station_code_field')])
    FROM fos_baggage)
WHERE defect IS NOT NULL
GROUP BY ALL
