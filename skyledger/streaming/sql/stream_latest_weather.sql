-- uses: weather_response_decode
SELECT airport_code, response_id, fetched_at, temperature, rainfall, wind_speed, weather_condition
FROM weather_response_decode
WHERE outcome = 'ok'
QUALIFY row_number() OVER (PARTITION BY airport_code ORDER BY fetched_at DESC, response_id DESC) = 1
