-- uses: flight_outcomes
WITH bad AS (
    SELECT departure_airport_id AS airport_id, scheduled_departure::DATE AS day, count(*) AS n,
           count(*) FILTER (cancelled OR delay > 15) AS disrupted
    FROM flight_outcomes
    WHERE departure_airport_id IS NOT NULL AND scheduled_departure IS NOT NULL
    GROUP BY ALL
    HAVING n >= 2 AND disrupted >= n / 2
),
starts AS (
    SELECT * FROM bad b ANTI JOIN bad eve ON eve.airport_id = b.airport_id AND eve.day = b.day - 1
)
SELECT b.airport_id, s.day AS first_date, max(b.day) AS last_date, count(*)::INT AS days,
       sum(b.n)::BIGINT AS flights, sum(b.disrupted)::BIGINT AS disrupted_flights
FROM bad b ASOF JOIN starts s ON s.airport_id = b.airport_id AND b.day >= s.day
GROUP BY ALL
