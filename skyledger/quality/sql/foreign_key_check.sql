SELECT child_table, child_column, missing_id, count(*) AS child_rows
FROM (
    SELECT 'flights' AS child_table, 'airline_id' AS child_column, airline_id AS missing_id
    FROM flights ANTI JOIN airlines USING (airline_id)
    UNION ALL
    SELECT 'flights', 'departure_airport_id', departure_airport_id
    FROM flights ANTI JOIN airports ON airport_id = departure_airport_id
    UNION ALL
    SELECT 'flights', 'arrival_airport_id', arrival_airport_id
    FROM flights ANTI JOIN airports ON airport_id = arrival_airport_id
    UNION ALL
    SELECT 'flight_delays', 'flight_id', flight_id FROM flight_delays ANTI JOIN flights USING (flight_id)
    UNION ALL
    SELECT 'flight_cancellations', 'flight_id', flight_id
    FROM flight_cancellations ANTI JOIN flights USING (flight_id)
    UNION ALL
    SELECT 'bookings', 'flight_id', flight_id FROM bookings ANTI JOIN flights USING (flight_id)
)
WHERE missing_id IS NOT NULL
GROUP BY ALL
