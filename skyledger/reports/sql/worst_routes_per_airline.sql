-- uses: synced_facts
SELECT airline_code,
       (row_number() OVER (PARTITION BY airline_code
                           ORDER BY lost_minutes DESC, origin_code, destination_code))::INT AS position,
       origin_code, destination_code, flights, lost_minutes,
       100 * lost_minutes / sum(lost_minutes) OVER (PARTITION BY airline_code) AS share_pct
FROM (
    SELECT airline_code, origin_code, destination_code, count(*) AS flights,
           (sum(delay_minutes) FILTER (delay_minutes > 0))::BIGINT AS lost_minutes
    FROM synced_facts WHERE NOT cancelled_flag GROUP BY ALL
)
WHERE lost_minutes > 0
QUALIFY position <= 3
