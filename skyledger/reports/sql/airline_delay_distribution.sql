-- uses: synced_facts
SELECT airline_code, count(*) AS flights,
       list(d ORDER BY d)[(50 * count(*) + 99) // 100] AS p50,
       list(d ORDER BY d)[(90 * count(*) + 99) // 100] AS p90,
       list(d ORDER BY d)[(99 * count(*) + 99) // 100] AS p99,
       max(d) AS max_delay, count(*) FILTER (d < 0) AS early,
       count(*) FILTER (d BETWEEN 0 AND 15) AS on_time, count(*) FILTER (d BETWEEN 16 AND 60) AS late,
       count(*) FILTER (d BETWEEN 61 AND 180) AS very_late, count(*) FILTER (d > 180) AS severe
FROM (SELECT airline_code, delay_minutes AS d FROM synced_facts WHERE NOT cancelled_flag)
GROUP BY airline_code
