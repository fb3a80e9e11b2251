WITH nulls AS (
    SELECT 'flights' AS entity,
        3 * count(*) - count(actual_departure_ts) - count(actual_arrival_ts) - count(cancellation_reason) AS cells
    FROM flights_clean
    UNION ALL
    SELECT 'customer_feedback', count(*) - count(comments) FROM feedback_clean
),
widths (entity, column_count) AS (VALUES
    ('airlines', 11), ('airports', 12), ('aircraft', 10), ('routes', 9), ('customers', 10),
    ('flights', 17), ('bookings', 11), ('payments', 10), ('baggage', 8), ('customer_feedback', 10)
)
SELECT entity, unnest(['parquet', 'csv']) AS output_format, count(id) AS row_count, column_count,
    coalesce(any_value(cells), 0) AS null_values, max(updated_at) AS max_updated_at
FROM widths LEFT JOIN all_clean USING (entity) LEFT JOIN nulls USING (entity)
GROUP BY entity, column_count
