WITH days AS (
    SELECT DISTINCT ON (booking_id, extract_date) *, coalesce(updated_at, '-infinity') AS stamp FROM bookings_rows
    ORDER BY updated_at DESC NULLS LAST, ingestion_timestamp DESC, batch_id DESC
)
SELECT booking_id, extract_date, previous_date,
    CASE
        WHEN previous_date IS NULL THEN 'insert'
        WHEN changed = '' THEN 'unchanged'
        WHEN stamp > previous_stamp THEN 'update'
        WHEN stamp = previous_stamp THEN 'silent_update'
        ELSE 'stale'
    END AS change_type, if(previous_date IS NULL, NULL, nullif(changed, '')) AS changed_columns
FROM (
    SELECT n.booking_id, n.extract_date, n.stamp, o.extract_date AS previous_date, o.stamp AS previous_stamp,
        concat_ws(',',
            if(n.booking_ref IS DISTINCT FROM o.booking_ref, 'booking_ref', NULL),
            if(n.customer_id IS DISTINCT FROM o.customer_id, 'customer_id', NULL),
            if(n.flight_id IS DISTINCT FROM o.flight_id, 'flight_id', NULL),
            if(n.booking_ts IS DISTINCT FROM o.booking_ts, 'booking_ts', NULL),
            if(n.cabin_class IS DISTINCT FROM o.cabin_class, 'cabin_class', NULL),
            if(n.seat_number IS DISTINCT FROM o.seat_number, 'seat_number', NULL),
            if(n.fare_amount IS DISTINCT FROM o.fare_amount, 'fare_amount', NULL),
            if(n.booking_status IS DISTINCT FROM o.booking_status, 'booking_status', NULL)) AS changed
    FROM days n ASOF LEFT JOIN days o ON o.booking_id = n.booking_id AND n.extract_date > o.extract_date)
