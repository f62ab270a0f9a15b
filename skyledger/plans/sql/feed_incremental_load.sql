-- uses: valid_feed
WITH members(kind, member, batch_no) AS (
    SELECT 'fact', to_json([flight_number]), batch_no FROM valid_feed
    UNION ALL SELECT 'date', to_json(date_key), batch_no FROM valid_feed
    UNION ALL SELECT 'airline', to_json(airline_code), batch_no FROM valid_feed
    UNION ALL SELECT 'airport', to_json(unnest([origin_code, destination_code])), batch_no
              FROM valid_feed
    UNION ALL SELECT 'route', json_array(origin_code, destination_code), batch_no FROM valid_feed
    UNION ALL SELECT 'weather',
                     json_array(temperature, rainfall, wind_speed, visibility, weather_condition),
                     batch_no
              FROM valid_feed
              WHERE coalesce(temperature, rainfall, wind_speed, visibility) IS NOT NULL
                 OR weather_condition IS NOT NULL
),
marked AS (
    SELECT *, batch_no = min(batch_no) OVER (PARTITION BY kind, member) AS is_new FROM members
),
sizes(batch_no, rows_read) AS (
    SELECT 1, count(*) FROM flight_feed WHERE received_at < '2024-01-01'
    UNION ALL SELECT 2, count(*) FROM flight_feed
              WHERE received_at >= '2024-01-01' AND received_at < '2024-03-01'
    UNION ALL SELECT 3, count(*) FROM flight_feed WHERE received_at >= '2024-03-01'
)
SELECT batch_no, rows_read,
       rows_read - count(*) FILTER (kind = 'fact') AS rejected,
       count(*) FILTER (kind = 'fact' AND NOT is_new) AS skipped_stored,
       count(*) FILTER (kind = 'fact' AND is_new)
           - count(DISTINCT member) FILTER (kind = 'fact' AND is_new) AS skipped_duplicate,
       count(DISTINCT member) FILTER (kind = 'fact' AND is_new) AS inserted,
       count(DISTINCT member) FILTER (kind = 'date' AND is_new) AS new_dates,
       count(DISTINCT member) FILTER (kind = 'airline' AND is_new) AS new_airlines,
       count(DISTINCT member) FILTER (kind = 'airport' AND is_new) AS new_airports,
       count(DISTINCT member) FILTER (kind = 'route' AND is_new) AS new_routes,
       count(DISTINCT member) FILTER (kind = 'weather' AND is_new) AS new_weather
FROM sizes LEFT JOIN marked USING (batch_no)
GROUP BY batch_no, rows_read
