-- uses: weather_response_decode
SELECT airport_code, time_bucket(INTERVAL 6 HOUR, fetched_at) AS period_start,
       count(*) AS responses, count(*) FILTER (outcome = 'ok') AS readings,
       min(temperature) AS min_temperature, max(temperature) AS max_temperature,
       max(rainfall) AS max_rainfall, max(wind_speed) AS max_wind_speed
FROM weather_response_decode
GROUP BY ALL
