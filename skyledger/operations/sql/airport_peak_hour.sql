WITH moves AS (
    SELECT * FROM (
        SELECT departure_airport_id AS airport_id, actual_departure AS moved_at FROM flights
        UNION ALL SELECT arrival_airport_id, actual_arrival FROM flights
    )
    WHERE airport_id IS NOT NULL AND moved_at IS NOT NULL
),
loads AS (
    SELECT *, count(*) OVER (PARTITION BY airport_id ORDER BY epoch_us(moved_at)
                             RANGE BETWEEN CURRENT ROW AND 3599999999 FOLLOWING) AS in_hour
    FROM moves
)
SELECT airport_id, moved_at::DATE AS movement_date, count(*) AS movements,
       max(in_hour) AS peak_movements, first(moved_at ORDER BY in_hour DESC, moved_at) AS peak_start
FROM loads
GROUP BY ALL
