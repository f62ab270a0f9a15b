-- uses: feed_values
WITH cells AS (
    SELECT file_name,
           unnest(['flight_date', 'departure_time', 'arrival_time', 'departure_delay_minutes',
                   'flight_duration_minutes', 'temperature', 'rainfall', 'wind_speed', 'visibility'])
               AS column_name,
           unnest([v.flight_date, v.departure_time, v.arrival_time, v.departure_delay_minutes,
                   v.flight_duration_minutes, v.temperature, v.rainfall, v.wind_speed, v.visibility])
               AS text,
           unnest([if(day IS NULL, NULL, 0), if(clocks[1] IS NULL, NULL, 0),
                   if(clocks[2] IS NULL, NULL, 0)]::DECIMAL(38, 24)[] || numbers) AS value
    FROM feed_values v JOIN flight_feed USING (src_order)
)
SELECT file_name, column_name,
       count(*) - count(text) AS missing_rows,
       count(text) - count(value) AS unreadable_rows,
       count(value) AS readable_rows,
       count(*) FILTER (if(column_name LIKE '%minutes', value <> trunc(value), value <> round(value, 2)))
           AS altered_rows
FROM cells
GROUP BY file_name, column_name
