WITH examples AS (
    SELECT booking_id, cabin_class, distance_km, fare_amount, utc_day(scheduled_departure_ts) AS departs_on
    FROM bookings_clean JOIN flights_clean USING (flight_id) WHERE fare_amount > 0
),
lines AS (
    SELECT cabin_class, if(count(DISTINCT distance_km) = 1, 0, regr_slope(fare_amount, distance_km)) AS b,
        avg(fare_amount) - b * avg(distance_km) AS a
    FROM examples WHERE departs_on < DATE '2026-07-01' GROUP BY cabin_class
)
SELECT booking_id, cabin_class, distance_km, fare_amount,
    if(a + b * distance_km < 49, 49, a + b * distance_km) AS predicted_fare
FROM examples LEFT JOIN lines USING (cabin_class)
WHERE departs_on >= DATE '2026-07-01'
