WITH legs AS (
    SELECT flight_id, aircraft_id, origin_airport_id, dest_airport_id,
        coalesce(actual_departure_ts, scheduled_departure_ts) AS departure_ts,
        coalesce(actual_arrival_ts, scheduled_arrival_ts) AS arrival_ts,
        row_number() OVER (PARTITION BY aircraft_id ORDER BY departure_ts, flight_id) AS turn
    FROM schedule_clean WHERE status != 'cancelled'
),
conflicts AS (
    SELECT 'wrong_airport' AS conflict, own, other FROM legs own JOIN legs other USING (aircraft_id)
    WHERE other.turn = own.turn - 1 AND own.origin_airport_id != other.dest_airport_id
    UNION ALL
    SELECT 'overlap', own, other FROM legs own JOIN legs other USING (aircraft_id)
    WHERE other.turn < own.turn AND own.departure_ts < other.arrival_ts
    QUALIFY row_number() OVER (PARTITION BY own.flight_id ORDER BY other.arrival_ts DESC, other.flight_id DESC) = 1
)
SELECT own.flight_id, conflict, own.aircraft_id, own.departure_ts, own.origin_airport_id,
    other.flight_id AS other_flight_id, other.arrival_ts AS other_arrival_ts,
    other.dest_airport_id AS other_dest_airport_id
FROM conflicts
