SELECT airline_id, departure_airport_id AS source, arrival_airport_id AS target, count(*) AS flights
FROM flights
WHERE airline_id IS NOT NULL AND departure_airport_id <> arrival_airport_id
GROUP BY ALL
