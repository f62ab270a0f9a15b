-- uses: synced_facts
SELECT *, flights / sum(flights) OVER market AS share,
       (rank() OVER (market ORDER BY flights DESC))::INT AS share_rank,
       sum(flights * flights) OVER market / pow(sum(flights) OVER market, 2) AS concentration
FROM (
    SELECT least(origin_code, destination_code) AS airport_a,
           greatest(origin_code, destination_code) AS airport_b, airline_code, count(*) AS flights
    FROM synced_facts WHERE NOT cancelled_flag GROUP BY ALL
)
WINDOW market AS (PARTITION BY airport_a, airport_b)
