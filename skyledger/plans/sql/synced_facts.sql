-- uses: candidate_flights
SELECT * EXCLUDE (airline_name), delay_minutes <= 15 AND NOT cancelled_flag AS is_on_time
FROM candidate_flights
QUALIFY row_number() OVER (PARTITION BY flight_number ORDER BY source, src_order, flight_id) = 1
