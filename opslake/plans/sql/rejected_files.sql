SELECT file_path, reason, landed_at, size_bytes FROM judged_files WHERE reason IS NOT NULL
