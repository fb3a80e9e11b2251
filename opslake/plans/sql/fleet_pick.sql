WITH fleets AS (
    SELECT airline_id, list(aircraft_id ORDER BY aircraft_id) AS ids, list(tail_number ORDER BY aircraft_id) AS tails,
        count(*) AS size
    FROM aircraft_clean
    WHERE status != 'retired' OR NOT EXISTS (SELECT 1 FROM aircraft_clean WHERE status != 'retired')
    GROUP BY ALL
)
SELECT flight_id, airline_id, aircraft_id, coalesce(size, 0) AS fleet_size,
    ids[(flight_id % size + size) % size + 1] AS substitute_id,
    tails[(flight_id % size + size) % size + 1] AS substitute_tail
FROM flights_clean LEFT JOIN fleets USING (airline_id)
WHERE list_contains(ids, aircraft_id) IS NOT TRUE
