WITH RECURSIVE late AS (
    SELECT * FROM flights
    WHERE airline_id IS NOT NULL AND departure_airport_id IS NOT NULL AND arrival_airport_id IS NOT NULL
      AND actual_departure > scheduled_departure + INTERVAL 15 MINUTE
      AND actual_arrival > actual_departure
),
causes AS (
    SELECT f.flight_id, c.flight_id AS cause_flight_id
    FROM late f
    LEFT JOIN late c ON c.airline_id = f.airline_id AND c.arrival_airport_id = f.departure_airport_id
        AND c.actual_arrival BETWEEN f.actual_departure - INTERVAL 90 MINUTE AND f.actual_departure
    QUALIFY row_number() OVER (PARTITION BY f.flight_id ORDER BY c.actual_arrival DESC, c.flight_id) = 1
),
chains AS (
    SELECT *, flight_id AS root_flight_id, 0 AS depth FROM causes WHERE cause_flight_id IS NULL
    UNION ALL
    SELECT c.*, p.root_flight_id, p.depth + 1
    FROM causes c JOIN chains p ON p.flight_id = c.cause_flight_id
)
SELECT *, count(*) OVER (PARTITION BY root_flight_id) AS chain_flights FROM chains
