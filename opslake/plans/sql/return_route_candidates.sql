SELECT airline_id, origin_airport_id, dest_airport_id, km AS distance_km,
    greatest(45, round_even(30 + 60 * km / 780, 0))::BIGINT AS block_minutes, is_international, (
        SELECT count(DISTINCT r.airline_id) FROM routes_clean r
        WHERE r.origin_airport_id = back.origin_airport_id AND r.dest_airport_id = back.dest_airport_id) AS competitors
FROM (
    SELECT DISTINCT airline_id, d.airport_id AS origin_airport_id, o.airport_id AS dest_airport_id,
        o.country != d.country AS is_international, 2 * 6371 * asin(least(1, sqrt(
        sin(radians(d.latitude - o.latitude) / 2) ^ 2
        + cos(radians(o.latitude)) * cos(radians(d.latitude)) * sin(radians(d.longitude - o.longitude) / 2) ^ 2))) AS km
    FROM routes_clean r
    JOIN airlines_clean a USING (airline_id)
    JOIN airports_clean o ON o.airport_id = r.origin_airport_id
    JOIN airports_clean d ON d.airport_id = r.dest_airport_id
    WHERE a.status = 'active' OR NOT EXISTS (SELECT 1 FROM airlines_clean WHERE status = 'active')) back
ANTI JOIN routes_clean USING (airline_id, origin_airport_id, dest_airport_id)
WHERE km >= 150
