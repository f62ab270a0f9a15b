-- uses: valid_feed
SELECT flight_number, date_key, max(src_order) AS last_src_order,
       arg_max(airline_code, src_order) AS airline_code,
       arg_max(f.delay_minutes, src_order) AS delay_minutes,
       arg_max(cancelled_flag, src_order) AS cancelled_flag,
       count(*) AS versions,
       arg_min(f.delay_minutes, src_order) AS first_delay_minutes
FROM valid_feed f
GROUP BY flight_number, date_key
