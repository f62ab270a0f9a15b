-- uses: valid_feed
SELECT date_key, airline_code, count(*) AS flights,
       count(*) FILTER (cancelled_flag) AS cancelled_flights,
       count(*) FILTER (delay_minutes <= 15 AND NOT cancelled_flag) AS on_time_flights,
       sum(delay_minutes)::BIGINT AS total_delay_minutes, max(batch_no) AS last_batch
FROM (
    SELECT * FROM valid_feed
    QUALIFY row_number() OVER (PARTITION BY flight_number ORDER BY batch_no, src_order) = 1
)
GROUP BY ALL
