SELECT DISTINCT baggage_id, batch_id, extract_date, updated_at,
    max(updated_at) OVER (ORDER BY extract_date RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING)
        - INTERVAL 24 HOUR AS watermark_ts
FROM baggage_rows WHERE faults = ''
QUALIFY updated_at < watermark_ts
