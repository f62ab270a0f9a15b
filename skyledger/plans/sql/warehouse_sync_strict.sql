-- uses: candidate_flights, oltp_flight_extract, weather_dimension_load
WITH checked(source, position, rows_found, invalid_rows) AS (
    SELECT 'feed', 1, count(*), count(*) - (SELECT count(*) FROM valid_feed) FROM flight_feed
    UNION ALL
    SELECT 'weather', 2, count(*), 0 FROM weather_warehouse_load
    UNION ALL
    SELECT 'oltp', 3, count(*), if(count(*) = 0, 0,
           count(*) - (SELECT count(*) FROM valid_flights)
           + (SELECT count(*) FROM airlines) - (SELECT count(*) FROM valid_airlines)
           + (SELECT count(*) FROM airports) - (SELECT count(*) FROM valid_airports))
    FROM oltp_flight_extract
),
verdicts AS (
    SELECT source, position,
           CASE WHEN invalid_rows > 0 THEN 'failed' WHEN rows_found = 0 THEN 'empty'
                ELSE 'loaded' END AS status,
           invalid_rows
    FROM checked
),
offered(source, kind, member) AS (
    SELECT source, 'fact', to_json([flight_number]) FROM candidate_flights
    UNION SELECT 'feed', 'airline', to_json(airline_code) FROM valid_feed
    UNION SELECT 'oltp', 'airline', to_json(upper(airline_code)) FROM valid_airlines
    UNION SELECT 'feed', 'weather',
                 json_array(temperature, rainfall, wind_speed, visibility, weather_condition)
          FROM weather_dimension_load WHERE source = 'feed'
    UNION SELECT 'weather', 'weather',
                 json_array(temperature, rainfall, wind_speed, visibility, weather_condition)
          FROM weather_warehouse_load
),
stored AS (SELECT * FROM offered JOIN verdicts USING (source) WHERE status = 'loaded')
SELECT v.*,
       count(DISTINCT member) FILTER (kind = 'fact') AS facts_after,
       count(DISTINCT member) FILTER (kind = 'airline') AS airlines_after,
       count(DISTINCT member) FILTER (kind = 'weather') AS weather_after
FROM verdicts v LEFT JOIN stored s ON s.position <= v.position
GROUP BY ALL
