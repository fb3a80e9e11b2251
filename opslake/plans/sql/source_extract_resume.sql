SELECT * FROM (
    SELECT utc_day(created_at) AS extract_date, entity, id AS record_id, 'insert' AS change_type, updated_at
    FROM all_clean
    UNION ALL
    SELECT utc_day(updated_at), entity, id, 'update', updated_at
    FROM all_clean WHERE utc_day(updated_at) > utc_day(created_at))
WHERE extract_date BETWEEN DATE '2026-08-24' AND DATE '2026-08-29'
    AND entity NOT IN ('airlines', 'airports', 'aircraft', 'routes')
