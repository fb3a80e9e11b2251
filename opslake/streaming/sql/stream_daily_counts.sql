SELECT entity, timezone('UTC', utc_day(ingestion_timestamp)::TIMESTAMP) AS window_start, count(*) AS row_count,
    count(*) FILTER (faults != '') AS invalid_rows, max(ingestion_timestamp) AS last_arrival
FROM all_rows WHERE entity NOT IN ('airlines', 'airports', 'aircraft', 'routes')
GROUP BY ALL
