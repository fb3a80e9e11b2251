SELECT file_path, extract_date, count(*) FILTER (is_valid) AS loaded, count(record) FILTER (NOT is_valid) AS invalid,
    count(*) - count(record) AS malformed, sum(if(is_valid, read_fare(record ->> 'FARE_USD'), 0)) AS fare_total
FROM judged_records WHERE entity = 'bookings' GROUP BY ALL
