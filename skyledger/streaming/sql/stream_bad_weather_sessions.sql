-- uses: weather_response_decode
WITH bad AS (
    SELECT *, fetched_at > lag(fetched_at) OVER (PARTITION BY airport_code ORDER BY fetched_at)
                           + INTERVAL 3 HOUR AS after_lull
    FROM weather_response_decode
    WHERE weather_condition IN ('Foggy', 'Rain', 'Thunderstorm')
)
SELECT airport_code, min(fetched_at) AS started_at, max(fetched_at) AS ended_at,
       count(*) AS readings, count(*) FILTER (weather_condition = 'Thunderstorm') AS thunder_readings,
       max(wind_speed) AS max_wind_speed
FROM (
    SELECT *, count(*) FILTER (after_lull) OVER (PARTITION BY airport_code ORDER BY fetched_at) AS episode
    FROM bad
)
GROUP BY airport_code, episode
