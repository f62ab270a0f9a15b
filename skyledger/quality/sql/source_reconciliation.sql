-- uses: feed_winners, oltp_warehouse_load
SELECT flight_number,
       CASE WHEN oltp_delay IS NULL THEN 'feed_only' WHEN feed_delay IS NULL THEN 'oltp_only'
            WHEN differing IS NULL THEN 'agree' ELSE 'differ' END AS outcome,
       differing, feed_delay, oltp_delay, lost_passengers
FROM (
    SELECT coalesce(f.flight_number, o.flight_number) AS flight_number,
           nullif(concat_ws(',',
               if(f.date_key <> o.date_key, 'date_key', NULL),
               if(f.airline_code <> o.airline_code, 'airline_code', NULL),
               if(f.origin_code <> o.origin_code, 'origin_code', NULL),
               if(f.destination_code <> o.destination_code, 'destination_code', NULL),
               if(f.delay_minutes <> o.delay_minutes, 'delay_minutes', NULL),
               if(f.cancelled_flag <> o.cancelled_flag, 'cancelled_flag', NULL)), '') AS differing,
           f.delay_minutes AS feed_delay, o.delay_minutes AS oltp_delay,
           if(f.date_key IS NULL, 0, coalesce(o.passenger_count, 0)) AS lost_passengers
    FROM feed_winners f
    FULL JOIN oltp_warehouse_load o ON f.flight_number IS NOT DISTINCT FROM o.flight_number
)
