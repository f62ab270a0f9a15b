-- uses: valid_feed
SELECT flight_date, count(*) AS flights,
       count(*) FILTER (lag <= 1) AS within_1_day, count(*) FILTER (lag <= 7) AS within_7_days,
       list(lag ORDER BY lag)[(95 * count(*) + 99) // 100] AS lag_95_days, max(lag) AS max_lag_days
FROM (
    SELECT flight_date, (min(received_at)::DATE - flight_date)::INT AS lag
    FROM valid_feed GROUP BY flight_number, flight_date
)
GROUP BY flight_date
