WITH shapes AS (
    SELECT *, json_keys(record) AS present,
        string_split(wire_names || ' source_system ingestion_timestamp batch_id file_name', ' ') AS declared
    FROM landed_records WHERE record IS NOT NULL
)
SELECT entity, field_name, if(list_contains(declared, field_name), 'missing', 'undeclared') AS drift,
    count(*) AS record_count, count(DISTINCT file_path) AS file_count,
    min(extract_date) AS first_seen, max(extract_date) AS last_seen
FROM (SELECT *, unnest(list_distinct(present || declared)) AS field_name FROM shapes)
WHERE list_contains(declared, field_name) != list_contains(present, field_name)
GROUP BY ALL
