SELECT booking_id, row_number() OVER (ORDER BY min(extract_date), booking_id) AS booking_sk,
    min(extract_date) AS assigned_on
FROM pss_bookings GROUP BY booking_id
