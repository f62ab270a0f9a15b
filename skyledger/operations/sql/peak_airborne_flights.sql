WITH flown AS (
    SELECT * FROM flights WHERE airline_id IS NOT NULL AND actual_arrival > actual_departure
),
levels AS (
    SELECT airline_id, instant, sum(sum(step)) OVER w AS under_way,
           epoch_us(lead(instant) OVER w) - epoch_us(instant) AS micros
    FROM (
        SELECT airline_id, actual_departure AS instant, 1 AS step FROM flown
        UNION ALL SELECT airline_id, actual_arrival, -1 FROM flown
    )
    GROUP BY airline_id, instant
    WINDOW w AS (PARTITION BY airline_id ORDER BY instant)
)
SELECT airline_id, (SELECT count(*) FROM flown f WHERE f.airline_id = l.airline_id) AS flights,
       max(under_way)::BIGINT AS peak_flights,
       first(instant ORDER BY under_way DESC, instant) AS peak_at,
       (sum(micros) FILTER (under_way > 0) // 1000000)::BIGINT AS active_seconds
FROM levels l
GROUP BY airline_id
