-- uses: candidate_flights
SELECT flight_number, date_key, source, airline_code, origin_code, destination_code, delay_minutes,
       passenger_count, cancelled_flag
FROM candidate_flights
QUALIFY row_number() OVER (
    PARTITION BY flight_number, date_key ORDER BY source, src_order, flight_id) = 1
