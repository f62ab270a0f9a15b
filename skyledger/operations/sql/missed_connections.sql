-- uses: flight_outcomes
WITH legs AS (
    SELECT passenger_id, flight_id,
           lead(flight_id) OVER (PARTITION BY passenger_id ORDER BY scheduled_departure, flight_id)
               AS next_id
    FROM (SELECT DISTINCT passenger_id, flight_id FROM bookings WHERE upper(booking_status) = 'CONFIRMED')
    JOIN flights USING (flight_id)
    WHERE passenger_id IS NOT NULL AND scheduled_departure IS NOT NULL
)
SELECT passenger_id, i.flight_id AS inbound_flight_id, o.flight_id AS outbound_flight_id,
       i.arrival_airport_id AS airport_id,
       (epoch_us(o.actual_departure) - epoch_us(i.actual_arrival)) // 60000000 AS transfer_minutes,
       CASE WHEN i.cancelled OR o.cancelled THEN 'cancelled'
            WHEN transfer_minutes IS NULL THEN 'unknown'
            WHEN transfer_minutes < 30 THEN 'missed' ELSE 'made' END AS outcome
FROM legs l
JOIN flight_outcomes i ON i.flight_id = l.flight_id
JOIN flight_outcomes o ON o.flight_id = l.next_id
WHERE i.arrival_airport_id = o.departure_airport_id
  AND o.scheduled_departure <= i.scheduled_departure + INTERVAL 24 HOUR
