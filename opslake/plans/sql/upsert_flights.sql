WITH offers AS (
    SELECT DISTINCT ON (flight_id, extract_date) flight_id, extract_date,
        (updated_at, ingestion_timestamp, batch_id) AS recency
    FROM flights_rows WHERE faults = '' ORDER BY recency DESC
),
counters AS (
    SELECT flight_id, min(extract_date) AS inserted_on, count(*) FILTER (recency > stored) AS updates_applied,
        count(*) FILTER (recency <= stored) AS updates_ignored
    FROM (
        SELECT *, max(recency) OVER (
            PARTITION BY flight_id ORDER BY extract_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS stored
        FROM offers)
    GROUP BY ALL
)
SELECT flight_id, status, delay_minutes, actual_arrival_ts, updated_at, batch_id, inserted_on, updates_applied,
    updates_ignored
FROM flights_clean JOIN counters USING (flight_id)
