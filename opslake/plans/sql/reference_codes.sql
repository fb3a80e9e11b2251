SELECT entity, record_id, derived_code, coalesce(own_code, derived_code) AS final_code,
    count(*) OVER (PARTITION BY entity, final_code) > 1 AS collides
FROM (
    SELECT 'bookings' AS entity, booking_id AS record_id, booking_ref AS own_code, array_to_string([
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789'[(booking_id % 2176782336 + 2176782336) // (36 ** place)::BIGINT % 36 + 1]
        FOR place IN [5, 4, 3, 2, 1, 0]], '') AS derived_code
    FROM bookings_current
    UNION ALL
    SELECT 'payments', payment_id, transaction_ref, printf('PAY%012d', payment_id) FROM payments_current
    UNION ALL
    SELECT 'baggage', baggage_id, tag_number, printf('BAG%010d', baggage_id) FROM baggage_current)
