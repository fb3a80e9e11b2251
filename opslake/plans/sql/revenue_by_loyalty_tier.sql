SELECT utc_month(payment_ts) AS payment_month, coalesce(v.loyalty_tier, 'unknown') AS tier_at_booking,
    coalesce(c.loyalty_tier, 'unknown') AS tier_now, count(*) AS payments, count(DISTINCT b.customer_id) AS customers,
    sum(amount) AS revenue_usd
FROM payments_clean JOIN bookings_clean b USING (booking_id)
LEFT JOIN customers_clean c ON c.customer_id = b.customer_id
LEFT JOIN customer_versions v ON v.customer_id = b.customer_id
    AND (version_no = 1 OR valid_from <= booking_ts) AND (valid_to IS NULL OR booking_ts < valid_to)
WHERE status = 'captured' AND currency = 'USD'
GROUP BY ALL
