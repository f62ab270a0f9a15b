-- uses: flight_outcomes
SELECT c.flight_id, c.passengers, n.flight_id AS next_flight_id,
       ((epoch_us(n.scheduled_departure) - epoch_us(c.scheduled_departure)) // 60000000)::INT
           AS wait_minutes
FROM (FROM flight_outcomes WHERE cancelled) c
LEFT JOIN (FROM flight_outcomes WHERE NOT cancelled) n
       ON n.departure_airport_id = c.departure_airport_id AND n.arrival_airport_id = c.arrival_airport_id
      AND n.scheduled_departure > c.scheduled_departure
      AND n.scheduled_departure <= c.scheduled_departure + INTERVAL 72 HOUR
QUALIFY row_number() OVER (PARTITION BY c.flight_id ORDER BY n.scheduled_departure, n.flight_id) = 1
