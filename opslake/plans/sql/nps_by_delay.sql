SELECT airline_id,
    CASE
        WHEN delay_minutes < 15 THEN 'on_time' WHEN delay_minutes < 60 THEN 'short'
        WHEN delay_minutes < 180 THEN 'long' ELSE 'severe'
    END AS delay_band, count(*) AS responses, avg(rating) AS avg_rating,
    count(*) FILTER (nps_score IN (9, 10)) AS promoters, count(*) FILTER (nps_score < 7) AS detractors,
    avg(CASE WHEN nps_score > 8 THEN 100 WHEN nps_score < 7 THEN -100 ELSE 0 END) AS nps,
    -- The formula gives 4.5, 3.5 and 2.5 at delays of -27, 63 and 153 minutes.
    avg(CASE WHEN delay_minutes < -27 THEN 5 WHEN delay_minutes <= 63 THEN 4 WHEN delay_minutes < 153 THEN 3 ELSE 2 END)
        AS avg_expected_rating
FROM feedback_clean JOIN flights_clean USING (flight_id)
WHERE status != 'cancelled'
GROUP BY ALL
