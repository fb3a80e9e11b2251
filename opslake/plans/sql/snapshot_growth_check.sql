WITH counts AS (
    SELECT entity, system_code, extract_date, count(DISTINCT id) AS id_count
    FROM (SELECT *, unnest((SELECT list(DISTINCT extract_date) FROM all_rows)) AS extract_date FROM data_sets)
    LEFT JOIN all_rows USING (entity, extract_date)
    GROUP BY ALL
)
SELECT entity, extract_date, id_count, lag(id_count) OVER days AS previous_count,
    previous_count IS NULL OR if(system_code = 'mdm', id_count >= previous_count,
        id_count BETWEEN 1 AND first(id_count) OVER days - 1) AS passed
FROM counts
WINDOW days AS (PARTITION BY entity ORDER BY extract_date)
