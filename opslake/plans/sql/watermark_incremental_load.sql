SELECT entity, extract_date, watermark_before, count(*) FILTER (is_staged) AS staged_rows,
    count(*) FILTER (NOT is_staged) AS skipped_rows,
    count(DISTINCT id) FILTER (is_first_day) - count(DISTINCT id) FILTER (is_first_day AND is_staged) AS missed_new_ids,
    greatest(watermark_before, max(updated_at)) AS watermark_after
FROM (
    SELECT *, extract_date = min(extract_date) OVER (PARTITION BY entity, id) AS is_first_day,
        max(updated_at) OVER (PARTITION BY entity ORDER BY extract_date
            RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING) AS watermark_before,
        coalesce(updated_at > watermark_before, true) AS is_staged
    FROM (
        SELECT DISTINCT * FROM all_rows
        WHERE faults = '' AND entity NOT IN ('airlines', 'airports', 'aircraft', 'routes')))
GROUP BY entity, extract_date, watermark_before
