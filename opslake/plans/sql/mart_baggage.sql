SELECT origin_airport_id, utc_month(scheduled_departure_ts) AS departure_month, count(*) AS tags,
    count(DISTINCT booking_id) AS bookings, sum(piece_count)::BIGINT AS pieces, sum(weight_kg) AS weight_kg,
    count(*) FILTER (g.status = 'delayed') AS delayed_tags, count(*) FILTER (g.status = 'lost') AS lost_tags,
    1000 * avg((g.status IN ('delayed', 'lost'))::INTEGER) AS mishandled_per_1000
FROM baggage_clean g JOIN bookings_clean USING (booking_id) JOIN flights_clean USING (flight_id)
GROUP BY ALL
