-- uses: weather_response_decode
SELECT (row_number() OVER (ORDER BY temperature, rainfall, wind_speed, weather_condition))::INT
           AS weather_key, *
FROM (
    SELECT DISTINCT temperature, rainfall, wind_speed, 10::DECIMAL(6, 2) AS visibility,
           weather_condition
    FROM weather_response_decode WHERE outcome = 'ok'
)
