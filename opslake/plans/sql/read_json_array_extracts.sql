SELECT file_path, read_whole(record ->> 'feedbackId') AS feedback_id,
    read_whole(record ->> 'customerId') AS customer_id, read_whole(record ->> 'flightId') AS flight_id,
    read_whole(record ->> 'bookingId') AS booking_id, read_whole(record ->> 'rating') AS rating,
    read_whole(record ->> 'nps') AS nps_score, read_text(record ->> 'comments') AS comments,
    read_time(record ->> 'submittedAt') AS submitted_ts, read_time(record ->> 'createdAt') AS created_at,
    read_time(record ->> 'updatedAt') AS updated_at, read_text(record ->> 'batch_id') AS batch_id
FROM landed_records WHERE entity = 'customer_feedback'
