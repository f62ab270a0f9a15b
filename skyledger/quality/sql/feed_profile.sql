WITH names AS (
    SELECT unnest(columns) AS column_name, generate_subscripts(columns, 1)::INT AS position
    FROM (SELECT ['flight_date', 'flight_number', 'airline_code', 'airline_name', 'airline_country',
                  'origin_airport', 'destination_airport', 'departure_time', 'arrival_time',
                  'departure_delay_minutes', 'flight_duration_minutes', 'cancelled_flag',
                  'temperature', 'rainfall', 'wind_speed', 'visibility', 'weather_condition'] AS columns)
),
head AS (
    SELECT list(to_json(f) ORDER BY src_order) AS shown
    FROM (FROM flight_feed ORDER BY src_order LIMIT 3) f
)
SELECT column_name, position, (SELECT count(*) FROM flight_feed) AS row_count,
       (SELECT shown[1] FROM head) ->> column_name AS value_1,
       (SELECT shown[2] FROM head) ->> column_name AS value_2,
       (SELECT shown[3] FROM head) ->> column_name AS value_3
FROM names
