WITH examples AS (
    SELECT airline_id, least(delay_minutes, 180) / 60 AS x, rating AS y
    FROM feedback_clean JOIN flights_clean USING (flight_id) WHERE status != 'cancelled'
),
lines AS (
    SELECT airline_id, if(count(DISTINCT x) = 1, 0, regr_slope(y, x)) AS b, avg(y) - b * avg(x) AS a
    FROM examples GROUP BY airline_id
)
SELECT airline_id, count(*) AS responses, a AS intercept, b AS points_per_hour, sqrt(avg((y - a - b * x) ^ 2)) AS rmse
FROM examples JOIN lines USING (airline_id)
GROUP BY ALL
