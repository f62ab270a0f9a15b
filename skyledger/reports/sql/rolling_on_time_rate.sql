-- uses: synced_facts
SELECT d.airline_code, d.flight_date,
       count(*) FILTER (f.flight_date = d.flight_date) AS flights,
       count(*) FILTER (d.flight_date - f.flight_date < 7) AS flights_7d,
       100 * avg(is_on_time::INT) FILTER (d.flight_date - f.flight_date < 7) AS on_time_pct_7d,
       count(*) AS flights_28d, 100 * avg(is_on_time::INT) AS on_time_pct_28d
FROM (SELECT DISTINCT airline_code, flight_date FROM synced_facts) d
JOIN synced_facts f ON f.airline_code = d.airline_code
                   AND f.flight_date BETWEEN d.flight_date - 27 AND d.flight_date
GROUP BY d.airline_code, d.flight_date
