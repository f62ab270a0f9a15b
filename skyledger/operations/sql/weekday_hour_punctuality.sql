-- uses: flight_outcomes
SELECT dayname(scheduled_departure) AS day_name, hour(scheduled_departure)::INT AS hour,
       count(*) AS flights, count(*) FILTER (cancelled) AS cancelled_flights,
       avg(delay) AS avg_delay_minutes,
       100 * avg((delay <= 15 AND NOT cancelled)::INT) AS on_time_pct
FROM flight_outcomes
WHERE scheduled_departure IS NOT NULL
GROUP BY ALL
