SELECT a.flight_id, a.arrival_airport_id AS airport_id, count(d.flight_id) AS onward_flights,
       count(*) FILTER (d.airline_id = a.airline_id) AS same_airline_flights,
       min(d.actual_departure) AS first_departure
FROM flights a
LEFT JOIN flights d ON d.departure_airport_id = a.arrival_airport_id AND d.flight_id <> a.flight_id
    AND d.actual_departure >= a.actual_arrival + INTERVAL 45 MINUTE
    AND d.actual_departure <= a.actual_arrival + INTERVAL 180 MINUTE
WHERE a.arrival_airport_id IS NOT NULL AND a.actual_arrival IS NOT NULL
GROUP BY a.flight_id, a.arrival_airport_id
