-- uses: flight_outcomes, valid_airlines, valid_airports
-- The operational flights that the warehouse accepts, converted.
SELECT * FROM (
    SELECT flight_id,
           regexp_replace(flight_number, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS flight_number,
           scheduled_departure::DATE AS flight_date,
           strftime(scheduled_departure, '%Y%m%d')::INT AS date_key,
           upper(airline_code) AS airline_code,
           upper(o.airport_code) AS origin_code,
           upper(d.airport_code) AS destination_code,
           actual_departure AS departure_time,
           actual_arrival AS arrival_time,
           try_cast(delay AS INT) AS delay_minutes,
           try_cast(coalesce(duration, 0) AS INT) AS flight_duration_minutes,
           try_cast(passengers AS INT) AS passenger_count,
           cancelled AS cancelled_flag
    FROM flight_outcomes f
    JOIN valid_airlines USING (airline_id)
    JOIN valid_airports o ON o.airport_id = f.departure_airport_id
    JOIN valid_airports d ON d.airport_id = f.arrival_airport_id
)
WHERE flight_date IS NOT NULL AND coalesce(length(flight_number), 0) <= 20
  AND delay_minutes IS NOT NULL AND flight_duration_minutes IS NOT NULL AND passenger_count IS NOT NULL
