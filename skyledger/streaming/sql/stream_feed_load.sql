-- uses: feed_winners
SELECT flight_number, src_order, date_key, airline_code, origin_code, destination_code,
       delay_minutes, cancelled_flag, weather_condition
FROM feed_winners
