WITH layouts (entity, columns) AS (VALUES
    ('airlines', 'airline_id,iata_code,icao_code,airline_name,country,alliance,headquarters_city,founded_year,status'),
    ('airports', 'airport_id,iata_code,icao_code,airport_name,city,country,region,timezone,latitude,longitude'),
    ('aircraft', 'aircraft_id,airline_id,tail_number,manufacturer,model,capacity,manufacture_year,status'),
    ('routes', 'route_id,airline_id,origin_airport_id,dest_airport_id,distance_km,typical_duration_min,'
        || 'is_international'),
    ('customers', 'customer_id,first_name,last_name,email,phone,date_of_birth,nationality,loyalty_tier'),
    ('flights', 'flight_id,flight_number,airline_id,aircraft_id,route_id,origin_airport_id,dest_airport_id,'
        || 'scheduled_departure_ts,scheduled_arrival_ts,actual_departure_ts,actual_arrival_ts,status,'
        || 'delay_minutes,cancellation_reason,distance_km'),
    ('bookings', 'booking_id,booking_ref,customer_id,flight_id,booking_ts,cabin_class,seat_number,fare_amount,'
        || 'booking_status'),
    ('payments', 'payment_id,booking_id,payment_ts,amount,currency,method,status,transaction_ref'),
    ('baggage', 'baggage_id,booking_id,tag_number,piece_count,weight_kg,status'),
    ('customer_feedback', 'feedback_id,customer_id,flight_id,booking_id,rating,nps_score,comments,submitted_ts')
)
SELECT entity, extract_date AS ingestion_date, count(DISTINCT (id, batch_id)) AS row_count,
    count(DISTINCT id) AS distinct_ids, layouts.columns || ',created_at,updated_at' AS column_names
FROM all_rows JOIN layouts USING (entity) WHERE faults = ''
GROUP BY ALL
