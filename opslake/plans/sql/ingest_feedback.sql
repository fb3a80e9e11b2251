SELECT DISTINCT ON (feedback_id, extract_date) feedback_id, extract_date AS ingestion_date,
    * EXCLUDE (feedback_id, source_system, ingestion_timestamp, batch_id, file_name, extract_date, sent, faults),
    nullif(faults, '') AS reject_reasons
FROM feedback_rows
ORDER BY updated_at DESC NULLS LAST, ingestion_timestamp DESC, batch_id DESC
