WITH entities AS (
    SELECT extract_date, extract_mode, entity, count(*) AS files, sum(coalesce(row_count, 0)) AS total
    FROM (SELECT extract_date, extract_mode, unnest(declared_files, recursive := true) FROM extract_manifests)
    WHERE entity IS NOT NULL GROUP BY ALL
),
runs AS (
    SELECT extract_date, extract_mode, count(*) AS manifest_count, count(DISTINCT batch_id) AS batch_count,
        count(DISTINCT source_system_code) AS system_count
    FROM extract_manifests GROUP BY ALL
)
SELECT runs.*, coalesce(sum(files), 0)::BIGINT AS file_count,
    coalesce(string_agg(entity || '=' || total, ',' ORDER BY entity), '') AS row_counts
FROM runs LEFT JOIN entities USING (extract_date, extract_mode)
GROUP BY ALL
