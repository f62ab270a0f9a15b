-- uses: synced_facts
SELECT *, (rank() OVER (PARTITION BY month_key ORDER BY departures + arrivals DESC))::INT AS traffic_rank
FROM (
    SELECT date_key // 100 AS month_key, airport_code,
           count(*) FILTER (outbound AND NOT cancelled_flag) AS departures,
           count(*) FILTER (NOT outbound AND NOT cancelled_flag) AS arrivals,
           coalesce(sum(passenger_count) FILTER (outbound AND NOT cancelled_flag), 0)::BIGINT
               AS passengers_out,
           coalesce(sum(passenger_count) FILTER (NOT outbound AND NOT cancelled_flag), 0)::BIGINT
               AS passengers_in,
           count(*) FILTER (outbound AND cancelled_flag) AS cancelled_departures
    FROM (
        SELECT *, origin_code AS airport_code, true AS outbound FROM synced_facts
        UNION ALL SELECT *, destination_code, false FROM synced_facts
    )
    GROUP BY ALL
)
