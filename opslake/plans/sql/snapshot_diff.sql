WITH snapshots AS (
    SELECT DISTINCT ON (entity, extract_date, record_id) entity, extract_date, record_id, cells
    FROM (
        SELECT 'airlines' AS entity, airline_id AS record_id, to_json(r) AS cells, extract_date, updated_at,
            ingestion_timestamp, batch_id
        FROM airlines_rows r
        UNION ALL
        SELECT 'airports', airport_id, to_json(r), extract_date, updated_at, ingestion_timestamp, batch_id
        FROM airports_rows r
        UNION ALL
        SELECT 'aircraft', aircraft_id, to_json(r), extract_date, updated_at, ingestion_timestamp, batch_id
        FROM aircraft_rows r
        UNION ALL
        SELECT 'routes', route_id, to_json(r), extract_date, updated_at, ingestion_timestamp, batch_id
        FROM routes_rows r)
    ORDER BY updated_at DESC NULLS LAST, ingestion_timestamp DESC, batch_id DESC
),
steps AS (
    SELECT entity, extract_date AS later, lag(extract_date) OVER (PARTITION BY entity ORDER BY extract_date) AS earlier
    FROM (SELECT DISTINCT entity, extract_date FROM snapshots)
    QUALIFY earlier IS NOT NULL
),
pairs AS (
    SELECT entity, later, record_id, any_value(cells) FILTER (extract_date = earlier) AS was,
        any_value(cells) FILTER (extract_date = later) AS now
    FROM steps JOIN snapshots USING (entity) WHERE extract_date IN (earlier, later)
    GROUP BY ALL
)
SELECT entity, later AS extract_date, record_id,
    CASE WHEN was IS NULL THEN 'added' WHEN now IS NULL THEN 'removed' ELSE 'changed' END AS change_type,
    if(change_type = 'changed', array_to_string([
        name FOR name IN json_keys(now)[:list_position(json_keys(now), 'updated_at')]
        IF (was ->> name) IS DISTINCT FROM (now ->> name)], ','), NULL) AS changed_columns
FROM pairs
WHERE change_type != 'changed' OR changed_columns != ''
