SELECT file_path, site, system_code, entity, extract_date, due_at,
    floor((epoch_us(landed_at) - epoch_us(due_at)) / 1e6)::BIGINT AS lateness_seconds, landed_at > due_at AS is_late
FROM extract_files
