-- uses: warehouse_sync
-- Quotients are rounded half away from zero in integers, since `/` gives a double.
SELECT airline_name, n AS total_flights, recorded_passengers,
       sign(delay) * ((200 * abs(delay) + n) // (2 * n)) / 100 AS avg_delay_mins,
       ((20000 * on_time + n) // (2 * n)) / 100 AS on_time_rate_pct
FROM (
    SELECT airline_name, count(*) AS n, sum(delay_minutes) AS delay,
           coalesce(sum(passenger_count), 0)::BIGINT AS recorded_passengers,
           count(*) FILTER (delay_minutes <= 15 AND NOT cancelled_flag) AS on_time
    FROM warehouse_sync GROUP BY airline_name
)
ORDER BY total_flights DESC, airline_name
