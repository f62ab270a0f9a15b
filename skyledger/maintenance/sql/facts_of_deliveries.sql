-- uses: candidate_flights
-- The facts, with their keys, after the feed's three deliveries and then the operational load.
SELECT flight_number, row_number() OVER (ORDER BY source, batch_no, src_order, flight_id) AS flight_key,
       date_key, airline_code, origin_code, destination_code, departure_time, arrival_time, delay_minutes,
       flight_duration_minutes, passenger_count, cancelled_flag,
       temperature, rainfall, wind_speed, visibility, weather_condition
FROM (
    FROM candidate_flights
    QUALIFY row_number() OVER (PARTITION BY flight_number ORDER BY source, batch_no, src_order, flight_id) = 1
)
