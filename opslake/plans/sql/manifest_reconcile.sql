WITH mentions AS (
    SELECT file_name, row_count AS declared, 0 AS loaded
    FROM (SELECT unnest(declared_files, recursive := true) FROM extract_manifests)
    WHERE file_name IS NOT NULL AND row_count IS NOT NULL
    UNION ALL
    SELECT file_name, NULL, 1 FROM all_rows
)
SELECT file_name, max(declared) AS declared_rows, sum(loaded)::BIGINT AS loaded_rows,
    CASE
        WHEN declared_rows IS NULL THEN 'undeclared'
        WHEN declared_rows = loaded_rows THEN 'match'
        WHEN loaded_rows = 0 THEN 'not_loaded'
        WHEN loaded_rows < declared_rows THEN 'short'
        ELSE 'over'
    END AS verdict
FROM mentions GROUP BY file_name
