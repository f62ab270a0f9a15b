-- uses: fact_correction_upsert
SELECT airline_code, date_key, count(*) AS flights,
       count(*) FILTER (cancelled_flag) AS cancelled_flights,
       count(*) FILTER (delay_minutes <= 15 AND NOT cancelled_flag) AS on_time_flights,
       sum(delay_minutes)::BIGINT AS total_delay_minutes
FROM fact_correction_upsert
GROUP BY ALL
