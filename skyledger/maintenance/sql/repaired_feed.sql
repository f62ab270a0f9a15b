-- uses: feed_quarantine, valid_feed
-- The quarantined feed rows after the standard repairs.
WITH stored_names AS (
    SELECT airline_code AS code, arg_min(airline_name, src_order) AS stored_name FROM valid_feed GROUP BY ALL
),
held AS (SELECT src_order, list(column_name) AS broken FROM feed_quarantine GROUP BY ALL)
SELECT f.* REPLACE (
    if('airline_name' IN broken, coalesce(stored_name, airline_name), airline_name) AS airline_name,
    if('airline_country' IN broken, NULL, airline_country) AS airline_country,
    if('temperature' IN broken, NULL, temperature) AS temperature,
    if('rainfall' IN broken, NULL, rainfall) AS rainfall,
    if('wind_speed' IN broken, NULL, wind_speed) AS wind_speed,
    if('visibility' IN broken, NULL, visibility) AS visibility,
    if('weather_condition' IN broken, NULL, weather_condition) AS weather_condition
)
FROM flight_feed f
JOIN held USING (src_order)
LEFT JOIN stored_names ON code = if('airline_code' IN broken, NULL, upper(airline_code))
