SELECT entity, extract_date, source_system, ingestion_timestamp, batch_id, file_name,
    count(*) AS row_count, count(DISTINCT id) AS distinct_ids,
    min(updated_at) AS min_updated_at, max(updated_at) AS max_updated_at,
    bool_and(source_system = system_name AND batch != '' AND ends_with(batch_id, ymd || '-' || batch)) AS lineage_ok
FROM (
    SELECT *, strftime(extract_date, '%Y%m%d') AS ymd,
        regexp_extract(file_name, printf('^[A-Z0-9]+_%s_%s_%s_([A-Z0-9]+)\.%s$',
            upper(system_code), token, ymd, file_format), 1) AS batch
    FROM all_rows JOIN data_sets USING (entity))
GROUP BY ALL
