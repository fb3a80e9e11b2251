SELECT entity, extract_date, count(*) AS row_count, count(DISTINCT id) AS distinct_ids
FROM judged_records
WHERE id || read_text(record ->> 'source_system') || read_time(record ->> 'ingestion_timestamp')
    || read_text(record ->> 'batch_id') || read_text(record ->> 'file_name') IS NOT NULL
GROUP BY ALL
