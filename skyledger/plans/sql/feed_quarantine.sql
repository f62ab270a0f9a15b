-- uses: feed_values
SELECT src_order, finding[1] AS column_name, finding[2] AS violation, finding[3] AS raw_value,
       file_name
FROM (
    SELECT src_order, f.file_name, unnest([
        ['flight_date', CASE WHEN v.flight_date IS NULL THEN 'missing'
                             WHEN day IS NULL THEN 'unreadable' END, f.flight_date],
        ['airline_code', CASE WHEN v.airline_code IS NULL THEN 'missing'
                              WHEN length(v.airline_code) > 10 THEN 'too_long' END, f.airline_code],
        ['airline_name', CASE WHEN v.airline_name IS NULL THEN 'missing'
                              WHEN length(v.airline_name) > 100 THEN 'too_long' END, f.airline_name],
        ['origin_airport', CASE WHEN v.origin_airport IS NULL THEN 'missing'
                                WHEN length(v.origin_airport) > 10 THEN 'too_long' END,
         f.origin_airport],
        ['destination_airport', CASE WHEN v.destination_airport IS NULL THEN 'missing'
                                     WHEN length(v.destination_airport) > 10 THEN 'too_long' END,
         f.destination_airport],
        ['flight_number', if(length(stripped_number) > 20, 'too_long', NULL), f.flight_number],
        ['airline_country', if(length(v.airline_country) > 100, 'too_long', NULL), f.airline_country],
        ['weather_condition', if(length(v.weather_condition) > 50, 'too_long', NULL),
         f.weather_condition],
        ['departure_delay_minutes',
         if(trunc(numbers[1]) NOT BETWEEN -2147483648 AND 2147483647, 'out_of_range', NULL),
         f.departure_delay_minutes],
        ['flight_duration_minutes',
         if(trunc(numbers[2]) NOT BETWEEN -2147483648 AND 2147483647, 'out_of_range', NULL),
         f.flight_duration_minutes],
        ['temperature', if(abs(round(numbers[3], 2)) >= 1000, 'out_of_range', NULL), f.temperature],
        ['rainfall', if(abs(round(numbers[4], 2)) >= 10000, 'out_of_range', NULL), f.rainfall],
        ['wind_speed', if(abs(round(numbers[5], 2)) >= 10000, 'out_of_range', NULL), f.wind_speed],
        ['visibility', if(abs(round(numbers[6], 2)) >= 10000, 'out_of_range', NULL), f.visibility]
    ]) AS finding
    FROM flight_feed f JOIN feed_values v USING (src_order)
)
WHERE finding[2] IS NOT NULL
