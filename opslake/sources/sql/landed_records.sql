-- The catalog of data sets, the files of the landing zone, and the records in their texts.
data_sets (entity, system_code, system_name, due, token, file_format, json_style, wire_names) AS (VALUES
    ('airlines', 'mdm', 'master_data', TIME '01:10:00', 'AIRLINES', 'csv', NULL,
        'airline_id iata icao name country alliance hq_city founded_year status created_at updated_at'),
    ('airports', 'mdm', 'master_data', TIME '01:10:00', 'AIRPORTS', 'csv', NULL,
        'airport_id iata icao name city country region tz lat lon created_at updated_at'),
    ('aircraft', 'mdm', 'master_data', TIME '01:10:00', 'AIRCRAFT', 'parquet', NULL, NULL),
    ('routes', 'mdm', 'master_data', TIME '01:10:00', 'ROUTES', 'csv', NULL,
        'ROUTE_ID AL_ID ORIG_ID DEST_ID DIST_KM BLOCK_MIN INTL_FLAG CREATED_AT UPDATED_AT'),
    ('customers', 'crm', 'customer', TIME '01:45:00', 'CUSTOMERS', 'csv', NULL,
        'CustomerID FirstName LastName Email Phone DOB Nationality LoyaltyTier CreatedAt UpdatedAt'),
    ('flights', 'fos', 'flight_ops', TIME '02:15:00', 'FLIGHTS', 'parquet', NULL, NULL),
    ('bookings', 'pss', 'booking', TIME '02:40:00', 'BOOKINGS', 'csv', NULL,
        'BOOKING_ID PNR PAX_ID FLT_ID BOOKED_AT CABIN SEAT FARE_USD PNR_STATUS CREATED_AT UPDATED_AT'),
    ('payments', 'pay', 'payment', TIME '03:05:00', 'SETTLEMENT', 'json', 'envelope',
        'paymentId bookingId paidAt amount currency method status txnRef createdAt updatedAt'),
    ('baggage', 'fos', 'flight_ops', TIME '02:15:00', 'BAGGAGE', 'jsonl', 'ndjson',
        'bagId pnrBookingId bagTag pieces weightKg bagStatus createdAt updatedAt'),
    ('customer_feedback', 'crm', 'customer', TIME '01:45:00', 'FEEDBACK', 'json', 'records',
        'feedbackId customerId flightId bookingId rating nps comments submittedAt createdAt updatedAt')
),
judged_files AS (
    SELECT f.* EXCLUDE (part), part.site, part.batch AS batch_token, d.*,
        timezone('UTC', extract_date + due) AS due_at,
        CASE
            WHEN part.site = '' THEN 'bad_name'
            WHEN entity IS NULL THEN 'unknown_token'
            WHEN part.sys != upper(system_code) THEN 'wrong_system'
            WHEN part.ext != file_format THEN 'wrong_format'
            WHEN extract_date IS NULL THEN 'bad_date'
            WHEN folders[-3] IS DISTINCT FROM system_code
                OR folders[-2] IS DISTINCT FROM 'extract_date=' || extract_date THEN 'wrong_folder'
        END AS reason
    FROM (
        SELECT *, string_split(file_path, '/') AS folders, folders[-1] AS file_name,
            regexp_extract(file_name, '^([A-Z0-9]+)_([A-Z]+)_([A-Z]+)_(\d{8})_([A-Z0-9]+)\.(csv|json|jsonl|parquet)$',
                ['site', 'sys', 'token', 'ymd', 'batch', 'ext']) AS part,
            try_strptime(part['ymd'], '%Y%m%d')::DATE AS extract_date
        FROM landing_files) f
    LEFT JOIN data_sets d ON d.token = part.token
    WHERE NOT starts_with(file_name, '_')
),
extract_files AS (SELECT * FROM judged_files WHERE reason IS NULL),
opened_files AS (
    SELECT *, CASE
        WHEN read_trim(file_text) IS NULL THEN 'empty'
        WHEN file_format IN ('json', 'parquet') AND objects IS NULL THEN 'unreadable'
        WHEN json_style = 'envelope' AND declared_count IS DISTINCT FROM len(objects) THEN 'count_mismatch'
        ELSE 'ok'
    END AS verdict
    FROM (
        SELECT *, if(file_format = 'json' AND json_valid(file_text), file_text, NULL) AS document,
            if(json_style = 'envelope', json_extract(document, '$.transactions'), json(document)) AS elements,
            if(json_type(elements) = 'ARRAY',
                [e FOR e IN json_extract(elements, '$[*]') IF json_type(e) = 'OBJECT'], NULL) AS objects,
            read_whole(document ->> 'record_count') AS declared_count
        FROM extract_files WHERE file_text IS NOT NULL)
),
text_lines AS (
    SELECT file_path, file_format, regexp_replace(line, '\r$', '') AS line,
        row_number() OVER (PARTITION BY file_path ORDER BY place) AS line_no
    FROM (
        SELECT file_path, file_format, unnest(lines) AS line, generate_subscripts(lines, 1) AS place
        FROM (
            SELECT *, string_split(if(file_format = 'csv', ltrim(file_text, chr(65279)), file_text), chr(10)) AS lines
            FROM extract_files WHERE file_format IN ('csv', 'jsonl')))
    WHERE read_trim(line) IS NOT NULL
),
csv_lines AS (
    SELECT file_path, line_no, if(regexp_full_match(line || ',', '(("([^"]|"")*"|[^",]*),)+'),
        [if(f LIKE '"%', replace(f[2:-2], '""', '"'), f)
            FOR f IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1)], NULL) AS fields
    FROM text_lines WHERE file_format = 'csv'
),
-- `record` is a JSON object whatever the format, and null for a malformed line.
landed_records AS (
    SELECT file_path, entity, extract_date, wire_names, record_no, record
    FROM (
        SELECT l.file_path, l.line_no AS record_no,
            to_json(map(if(len(l.fields) = len(h.fields), h.fields, NULL), l.fields)) AS record
        FROM csv_lines l JOIN csv_lines h ON h.file_path = l.file_path AND h.line_no = 1 AND l.line_no > 1
        UNION ALL
        SELECT file_path, line_no, json(if(json_valid(line) AND read_trim(line) LIKE '{%', line, NULL))
        FROM text_lines WHERE file_format = 'jsonl'
        UNION ALL
        SELECT file_path, generate_subscripts(objects, 1), unnest(objects) FROM opened_files)
    JOIN extract_files USING (file_path)
),
judged_records AS (
    SELECT *, id IS NOT NULL AND created_at IS NOT NULL AND updated_at IS NOT NULL AND CASE entity
        WHEN 'airlines' THEN
            read_trim(record ->> 'iata') || read_trim(record ->> 'icao') || read_trim(record ->> 'name')
            || read_text(record ->> 'country') || read_text(record ->> 'alliance') || read_text(record ->> 'hq_city')
            || read_whole(record ->> 'founded_year') IS NOT NULL
            AND lower(record ->> 'status') IN ('active', 'inactive')
        WHEN 'airports' THEN
            read_trim(record ->> 'iata') || read_trim(record ->> 'icao') || read_text(record ->> 'name')
            || read_text(record ->> 'city') || read_text(record ->> 'country') || read_text(record ->> 'region')
            || read_text(record ->> 'tz') || read_number(record ->> 'lat') || read_number(record ->> 'lon') IS NOT NULL
        WHEN 'routes' THEN
            read_whole(record ->> 'AL_ID') || read_whole(record ->> 'ORIG_ID') || read_whole(record ->> 'DEST_ID')
            || read_number(record ->> 'DIST_KM') || read_whole(record ->> 'BLOCK_MIN')
            || read_flag(record ->> 'INTL_FLAG') IS NOT NULL
        WHEN 'customers' THEN
            read_trim(record ->> 'FirstName') || read_trim(record ->> 'LastName') || read_text(record ->> 'Email')
            || read_phone(record ->> 'Phone') || read_day(record ->> 'DOB')
            || read_text(record ->> 'Nationality') IS NOT NULL
            AND lower(record ->> 'LoyaltyTier') IN ('standard', 'silver', 'gold', 'platinum')
        WHEN 'bookings' THEN
            read_trim(record ->> 'PNR') || read_whole(record ->> 'PAX_ID') || read_whole(record ->> 'FLT_ID')
            || read_time(record ->> 'BOOKED_AT') || read_text(record ->> 'SEAT')
            || read_fare(record ->> 'FARE_USD') IS NOT NULL
            AND lower(record ->> 'CABIN') IN ('economy', 'premium_economy', 'business', 'first')
            AND lower(record ->> 'PNR_STATUS') IN ('confirmed', 'checked_in', 'no_show', 'cancelled', 'refunded')
        WHEN 'payments' THEN
            read_whole(record ->> 'bookingId') || read_time(record ->> 'paidAt') || read_number(record ->> 'amount')
            || read_text(record ->> 'currency') || read_text(record ->> 'txnRef') IS NOT NULL
            AND lower(record ->> 'method') IN ('card', 'wallet', 'miles', 'bank_transfer')
            AND lower(record ->> 'status') IN ('captured', 'failed', 'refunded', 'pending')
        WHEN 'baggage' THEN
            read_whole(record ->> 'pnrBookingId') || read_text(record ->> 'bagTag') || read_whole(record ->> 'pieces')
            || read_number(record ->> 'weightKg') IS NOT NULL
            AND lower(record ->> 'bagStatus') IN ('checked', 'loaded', 'claimed', 'delayed', 'lost')
        WHEN 'customer_feedback' THEN
            read_whole(record ->> 'customerId') || read_whole(record ->> 'flightId')
            || read_whole(record ->> 'bookingId') || read_time(record ->> 'submittedAt') IS NOT NULL
            AND read_whole(record ->> 'rating') BETWEEN 1 AND 5 AND read_whole(record ->> 'nps') BETWEEN 0 AND 10
    END IS TRUE AS is_valid
    FROM (
        SELECT *, string_split(wire_names, ' ') AS names, read_whole(record ->> names[1]) AS id,
            read_time(record ->> names[-2]) AS created_at, read_time(record ->> names[-1]) AS updated_at
        FROM landed_records)
)
