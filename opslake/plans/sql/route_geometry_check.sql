SELECT route_id, round_even(km, 1) AS expected_km,
    greatest(45, round_even(30 + 60 * km / 780, 0))::BIGINT AS expected_minutes, abroad AS expected_international,
    concat_ws(',', if(abs(distance_km - km) > 0.1, 'distance', NULL),
        if(typical_duration_min != expected_minutes, 'duration', NULL),
        if(is_international != abroad, 'flag', NULL), if(km < 150, 'too_short', NULL)) AS findings
FROM (
    SELECT r.*, o.country != d.country AS abroad, 2 * 6371 * asin(least(1, sqrt(
        sin(radians(d.latitude - o.latitude) / 2) ^ 2
        + cos(radians(o.latitude)) * cos(radians(d.latitude)) * sin(radians(d.longitude - o.longitude) / 2) ^ 2))) AS km
    FROM routes_clean r
    JOIN airports_clean o ON o.airport_id = origin_airport_id
    JOIN airports_clean d ON d.airport_id = dest_airport_id)
WHERE findings != ''
