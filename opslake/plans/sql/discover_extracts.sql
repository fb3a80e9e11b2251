SELECT file_path, row_number() OVER (ORDER BY file_path) AS file_no, file_name, site, system_code, entity,
    extract_date, batch_token, file_format, json_style, size_bytes
FROM extract_files
