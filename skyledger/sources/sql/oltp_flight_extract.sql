-- uses: flight_outcomes
SELECT flight_id, flight_number, airline_code,
       o.airport_code AS origin_code, d.airport_code AS destination_code,
       scheduled_departure, actual_departure, actual_arrival, status AS flight_status,
       delay AS delay_minutes, coalesce(duration, 0) AS calculated_duration,
       passengers AS passenger_count, last_cancellation AS cancellation_id
FROM flight_outcomes f
JOIN airlines USING (airline_id)
JOIN airports o ON o.airport_id = f.departure_airport_id
JOIN airports d ON d.airport_id = f.arrival_airport_id
