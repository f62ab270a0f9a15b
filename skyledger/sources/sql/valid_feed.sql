-- uses: feed_values, feed_quarantine
-- The feed's valid rows, converted, with the delivery that each came in.
SELECT src_order, f.file_name, f.received_at,
       CASE WHEN f.received_at < '2024-01-01' THEN 1
            WHEN f.received_at < '2024-03-01' THEN 2 ELSE 3 END AS batch_no,
       stripped_number AS flight_number,
       day AS flight_date,
       strftime(day, '%Y%m%d')::INT AS date_key,
       upper(v.airline_code) AS airline_code,
       upper(v.origin_airport) AS origin_code,
       upper(v.destination_airport) AS destination_code,
       v.airline_code AS airline_spelling, v.origin_airport, v.destination_airport,
       v.airline_name, v.airline_country,
       day + if(v.departure_time IS NULL, TIME '00:00:00', clocks[1]) AS departure_time,
       day + if(v.arrival_time IS NULL, TIME '00:00:00', clocks[2]) AS arrival_time,
       coalesce(try_cast(trunc(numbers[1]) AS INT), 0) AS delay_minutes,
       coalesce(try_cast(trunc(numbers[2]) AS INT), 0) AS flight_duration_minutes,
       NULL::INT AS passenger_count,
       coalesce(NOT regexp_full_match(
           lower(trim(v.cancelled_flag, ' ')), 'f|false|n|no|[+-]?(0+\.?0*|\.0+)(e[+-]?\d+)?'
       ), false) AS cancelled_flag,
       try_cast(round(numbers[3], 2) AS DECIMAL(5, 2)) AS temperature,
       try_cast(round(numbers[4], 2) AS DECIMAL(6, 2)) AS rainfall,
       try_cast(round(numbers[5], 2) AS DECIMAL(6, 2)) AS wind_speed,
       try_cast(round(numbers[6], 2) AS DECIMAL(6, 2)) AS visibility,
       v.weather_condition
FROM feed_values v JOIN flight_feed f USING (src_order)
WHERE src_order NOT IN (SELECT src_order FROM feed_quarantine)
