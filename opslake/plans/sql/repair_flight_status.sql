SELECT flight_id, new_status AS status, new_delay AS delay_minutes, departure AS actual_departure_ts,
    arrival AS actual_arrival_ts,
    (new_status, new_delay, departure, arrival) IS DISTINCT FROM
        (f.status, f.delay_minutes, f.actual_departure_ts, f.actual_arrival_ts) AS repaired,
    least(updated_at, ingestion_timestamp) AS updated_at
FROM (
    SELECT *, status AS new_status, 0 AS new_delay, NULL AS departure, NULL AS arrival
    FROM flights_clean WHERE status = 'cancelled'
    UNION ALL
    SELECT *, CASE WHEN status = 'diverted' THEN status WHEN delay_minutes >= 15 THEN 'delayed' ELSE 'arrived' END,
        delay_minutes,
        coalesce(actual_departure_ts, scheduled_departure_ts + to_minutes(greatest(delay_minutes - 3, 0))),
        coalesce(actual_arrival_ts, scheduled_arrival_ts)
    FROM flights_clean WHERE status != 'cancelled') f
