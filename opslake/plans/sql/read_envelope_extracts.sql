SELECT file_path, read_text(document ->> 'batch_id') AS batch_id, declared_count AS record_count,
    read_whole(record ->> 'paymentId') AS payment_id, read_whole(record ->> 'bookingId') AS booking_id,
    read_time(record ->> 'paidAt') AS payment_ts, read_number(record ->> 'amount') AS amount,
    read_upper(record ->> 'currency') AS currency, read_lower(record ->> 'method') AS method,
    read_lower(record ->> 'status') AS status, read_text(record ->> 'txnRef') AS transaction_ref,
    read_time(record ->> 'createdAt') AS created_at, read_time(record ->> 'updatedAt') AS updated_at
FROM (SELECT file_path, document, declared_count, unnest(objects) AS record FROM opened_files WHERE entity = 'payments')
