SELECT file_path, record IS NULL AS malformed, read_text(record ->> 'CustomerID') AS customer_id,
    read_text(record ->> 'FirstName') AS first_name, read_text(record ->> 'LastName') AS last_name,
    read_text(record ->> 'Email') AS email, read_text(record ->> 'Phone') AS phone,
    read_text(record ->> 'DOB') AS date_of_birth, read_text(record ->> 'Nationality') AS nationality,
    read_text(record ->> 'LoyaltyTier') AS loyalty_tier, read_text(record ->> 'CreatedAt') AS created_at,
    read_text(record ->> 'UpdatedAt') AS updated_at, read_text(record ->> 'batch_id') AS batch_id
FROM landed_records WHERE entity = 'customers'
