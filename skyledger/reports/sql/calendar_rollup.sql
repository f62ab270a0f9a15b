-- uses: synced_facts
SELECT CASE WHEN day IS NOT NULL THEN 'day' WHEN month IS NOT NULL THEN 'month'
            WHEN quarter IS NOT NULL THEN 'quarter' WHEN year IS NOT NULL THEN 'year'
            ELSE 'all' END AS grain,
       year, quarter, month, day, count(*) AS flights,
       count(*) FILTER (cancelled_flag) AS cancelled_flights,
       count(DISTINCT airline_code) AS airlines,
       coalesce(sum(passenger_count), 0)::BIGINT AS passengers,
       avg(delay_minutes) AS avg_delay_minutes, 100 * avg(is_on_time::INT) AS on_time_pct
FROM (
    SELECT *, year(flight_date)::INT AS year, quarter(flight_date)::INT AS quarter,
           month(flight_date)::INT AS month, day(flight_date)::INT AS day
    FROM synced_facts
)
GROUP BY ROLLUP (year, quarter, month, day)
HAVING count(*) > 0
