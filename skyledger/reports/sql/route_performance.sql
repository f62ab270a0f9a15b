-- uses: synced_facts
WITH routes AS (
    SELECT origin_code, destination_code, count(*) AS flights,
           count(DISTINCT airline_code) AS airlines,
           count(*) FILTER (cancelled_flag) AS cancelled_flights,
           coalesce(sum(passenger_count), 0)::BIGINT AS passengers,
           avg(delay_minutes) AS avg_delay_minutes, 100 * avg(is_on_time::INT) AS on_time_pct,
           avg(flight_duration_minutes) FILTER (flight_duration_minutes > 0) AS avg_duration_minutes
    FROM synced_facts GROUP BY ALL
)
SELECT r.*, coalesce(back.flights, 0) AS return_flights
FROM routes r
LEFT JOIN routes back ON back.origin_code = r.destination_code AND back.destination_code = r.origin_code
