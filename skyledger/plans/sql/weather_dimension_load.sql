-- uses: valid_feed, weather_warehouse_load
SELECT (row_number() OVER (
           ORDER BY source, temperature NULLS FIRST, rainfall NULLS FIRST, wind_speed NULLS FIRST,
                    visibility NULLS FIRST, weather_condition NULLS FIRST))::INT AS weather_key, *
FROM (
    SELECT temperature, rainfall, wind_speed, visibility, weather_condition, min(source) AS source
    FROM (
        SELECT *, 'feed' AS source FROM valid_feed
        UNION ALL BY NAME
        SELECT *, 'weather' AS source FROM weather_warehouse_load
    )
    WHERE coalesce(temperature, rainfall, wind_speed, visibility) IS NOT NULL
       OR weather_condition IS NOT NULL
    GROUP BY ALL
)
