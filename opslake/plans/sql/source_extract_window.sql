WITH extracts AS (
    SELECT *, if(day = DATE '2026-08-23', 'full', 'incremental') AS extract_mode
    FROM (SELECT *, unnest([DATE '2026-08-23', DATE '2026-08-24', DATE '2026-08-25']) AS day FROM data_sets)
),
offered AS (
    SELECT e.*, c.updated_at, if(extract_mode = 'full' OR system_code = 'mdm', utc_day(c.created_at) <= day,
        utc_day(c.created_at) = day OR (c.updated_at > c.created_at AND utc_day(c.updated_at) = day)) AS is_sent
    FROM extracts e LEFT JOIN all_clean c USING (entity)
)
SELECT day AS extract_date, entity, extract_mode, system_code, file_format,
    timezone('UTC', day + due) AS ingestion_timestamp,
    count(*) FILTER (is_sent) AS row_count, max(updated_at) FILTER (is_sent) AS max_updated_at,
    printf('PROD_%s_%s_%s_%s.%s', upper(system_code), token, strftime(day, '%Y%m%d'),
        upper(sha256('PROD|' || day)[:8]), file_format) AS file_name
FROM offered
GROUP BY ALL
