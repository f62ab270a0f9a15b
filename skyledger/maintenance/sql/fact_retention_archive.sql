-- uses: synced_facts
SELECT flight_number, if(date_key < 20240115, 'archive', 'live') AS location,
       row_number() OVER (ORDER BY source, src_order, flight_id) AS flight_key,
       date_key, airline_code, origin_code, destination_code, delay_minutes, passenger_count,
       cancelled_flag, weather_condition
FROM synced_facts
