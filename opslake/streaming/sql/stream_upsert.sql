SELECT payment_id, booking_id, amount, currency, status, transaction_ref, updated_at, batch_id FROM payments_clean
