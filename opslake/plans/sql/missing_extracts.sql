WITH owed AS (
    SELECT site, entity, system_code, unnest((
        SELECT generate_series(min(extract_date), max(extract_date), INTERVAL 1 DAY) FROM extract_files))::DATE
        AS extract_date
    FROM (SELECT DISTINCT site, system_code FROM extract_files) JOIN data_sets USING (system_code)
)
SELECT site, entity, extract_date, system_code, (
    SELECT max(f.extract_date) FROM extract_files f
    WHERE f.site = owed.site AND f.entity = owed.entity AND f.extract_date < owed.extract_date) AS last_delivered
FROM owed ANTI JOIN extract_files USING (site, entity, extract_date)
