-- uses: warehouse_sync
SELECT date_key // 10000 AS year, (date_key // 100 % 100 + 2) // 3 AS quarter, airline_name,
       origin_country, weather_condition, count(*) AS flights,
       count(*) FILTER (cancelled_flag) AS cancelled_flights,
       sum(delay_minutes)::BIGINT AS total_delay_minutes
FROM warehouse_sync
GROUP BY ALL
