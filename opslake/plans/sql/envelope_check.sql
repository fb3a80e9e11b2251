SELECT file_path, verdict, if(objects IS NULL, NULL, declared_count) AS declared_count, len(objects) AS actual_count,
    len([o FOR o IN objects IF json_type(o, '$.amount') = 'VARCHAR']) AS text_amounts,
    len([o FOR o IN objects IF (o ->> 'file_name') IS DISTINCT FROM file_name]) AS foreign_records
FROM opened_files WHERE entity = 'payments'
