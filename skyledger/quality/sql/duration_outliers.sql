-- uses: flight_outcomes
WITH centred AS (
    SELECT flight_id, departure_airport_id, arrival_airport_id, duration AS duration_minutes,
           median(duration::DOUBLE) OVER route AS route_median
    FROM flight_outcomes
    WHERE duration IS NOT NULL AND departure_airport_id IS NOT NULL AND arrival_airport_id IS NOT NULL
    WINDOW route AS (PARTITION BY departure_airport_id, arrival_airport_id)
    QUALIFY count(*) OVER route >= 5
)
SELECT *, median(abs(duration_minutes - route_median))
              OVER (PARTITION BY departure_airport_id, arrival_airport_id) AS route_deviation
FROM centred
QUALIFY abs(duration_minutes - route_median) > greatest(15, 5 * route_deviation)
