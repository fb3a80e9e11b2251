SELECT site, entity, extract_date, file_path, batch_token, landed_at,
    count(*) OVER same - 1 AS superseded_files, (sum(size_bytes) OVER same - size_bytes)::BIGINT AS superseded_bytes
FROM extract_files
WINDOW same AS (PARTITION BY site, entity, extract_date)
QUALIFY row_number() OVER (same ORDER BY landed_at DESC, file_path DESC) = 1
