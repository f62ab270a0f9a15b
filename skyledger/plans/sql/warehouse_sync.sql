-- uses: synced_facts, airline_dimension_load, airport_dimension_load
SELECT flight_number, date_key, f.airline_code, a.airline_name, origin_code,
       o.country AS origin_country, destination_code, departure_time, arrival_time, delay_minutes,
       flight_duration_minutes, passenger_count, cancelled_flag,
       temperature, rainfall, wind_speed, visibility, weather_condition
FROM synced_facts f
JOIN airline_dimension_load a ON upper(a.airline_code) = f.airline_code
JOIN airport_dimension_load o ON upper(o.airport_code) = f.origin_code
