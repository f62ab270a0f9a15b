-- uses: synced_facts
WITH months AS (
    SELECT airline_code, date_key // 100 AS month_key, count(*) AS flights,
           ((20000 * count(*) FILTER (is_on_time) + count(*)) // (2 * count(*)) * 0.01)::DECIMAL(5, 2)
               AS on_time_rate_pct
    FROM synced_facts GROUP BY 1, 2
)
SELECT m.*,
       (rank() OVER (PARTITION BY m.month_key ORDER BY m.on_time_rate_pct DESC))::INT AS month_rank,
       (m.on_time_rate_pct - p.on_time_rate_pct)::DECIMAL(6, 2) AS change_pct,
       (sum(m.flights) OVER (PARTITION BY m.airline_code, m.month_key // 100 ORDER BY m.month_key))::BIGINT
           AS year_to_date_flights
FROM months m
LEFT JOIN months p ON p.airline_code = m.airline_code
                  AND p.month_key = m.month_key - if(m.month_key % 100 = 1, 89, 1)
