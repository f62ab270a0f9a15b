-- uses: feed_winners
SELECT flight_number, date_key, airline_code, origin_code, destination_code, departure_time,
       arrival_time, delay_minutes, flight_duration_minutes, passenger_count, cancelled_flag,
       temperature, rainfall, wind_speed, visibility, weather_condition
FROM feed_winners
