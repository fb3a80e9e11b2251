SELECT file_path, record IS NULL AS malformed, read_whole(record ->> 'bagId') AS baggage_id,
    read_whole(record ->> 'pnrBookingId') AS booking_id, read_text(record ->> 'bagTag') AS tag_number,
    read_whole(record ->> 'pieces') AS piece_count, read_number(record ->> 'weightKg') AS weight_kg,
    read_lower(record ->> 'bagStatus') AS status, read_time(record ->> 'createdAt') AS created_at,
    read_time(record ->> 'updatedAt') AS updated_at,
    nullif(array_to_string([
        name || '=' || coalesce(record ->> name, '') FOR name IN list_sort(json_keys(record))
        IF name NOT IN string_split(wire_names || ' source_system ingestion_timestamp batch_id file_name', ' ')
    ], ';'), '') AS residual
FROM landed_records WHERE entity = 'baggage'
