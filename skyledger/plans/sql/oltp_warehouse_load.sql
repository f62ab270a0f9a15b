-- uses: valid_flights
SELECT * EXCLUDE (flight_id, flight_date), NULL::INT AS weather_key
FROM valid_flights
QUALIFY row_number() OVER (PARTITION BY flight_number ORDER BY flight_id) = 1
