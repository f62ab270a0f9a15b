-- uses: synced_facts, candidate_flights
WITH withdrawn AS (
    SELECT file_name FROM flight_feed WHERE received_at >= '2023-11-01' AND received_at < '2023-12-01'
),
successors AS (
    SELECT * FROM candidate_flights ANTI JOIN withdrawn USING (file_name)
    QUALIFY row_number() OVER (PARTITION BY flight_number ORDER BY source, src_order, flight_id) = 1
)
SELECT f.flight_number, f.src_order AS old_src_order, coalesce(s.source, 'none') AS successor,
       coalesce(s.src_order, s.flight_id) AS successor_id, s.date_key, s.airline_code, s.origin_code,
       s.destination_code, s.delay_minutes, s.passenger_count, s.cancelled_flag, s.weather_condition
FROM synced_facts f
LEFT JOIN successors s ON s.flight_number IS NOT DISTINCT FROM f.flight_number
WHERE f.file_name IN (SELECT file_name FROM withdrawn)
