WITH nulls AS (
    SELECT 'flights' AS entity, flight_id AS id, (actual_departure_ts IS NULL)::INTEGER
        + (actual_arrival_ts IS NULL)::INTEGER + (cancellation_reason IS NULL)::INTEGER AS cells
    FROM flights_clean
    UNION ALL
    SELECT 'customer_feedback', feedback_id, (comments IS NULL)::INTEGER FROM feedback_clean
)
SELECT entity, id AS record_id, updated_at, system_name AS source_system,
    timezone('UTC', DATE '2026-08-23' + due) AS ingestion_timestamp, coalesce(cells, 0) AS null_fields
FROM all_clean JOIN data_sets USING (entity) LEFT JOIN nulls USING (entity, id)
