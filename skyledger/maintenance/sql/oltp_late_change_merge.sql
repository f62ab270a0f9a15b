-- uses: flight_outcomes
SELECT * FROM (
    SELECT flight_id,
           coalesce((SELECT max(delay_minutes) FROM flight_delays d
                     WHERE d.flight_id = f.flight_id AND reported_at < '2024-03-01'),
                    observed, 0) AS old_delay,
           delay AS new_delay,
           (SELECT count(*) FROM bookings b
            WHERE b.flight_id = f.flight_id AND booked_at < '2024-03-01'
              AND upper(booking_status) = 'CONFIRMED') AS old_passengers,
           passengers AS new_passengers,
           status IS NOT DISTINCT FROM 'CANCELLED' OR EXISTS (
               FROM flight_cancellations c
               WHERE c.flight_id = f.flight_id AND cancelled_at < '2024-03-01') AS old_cancelled,
           cancelled AS new_cancelled
    FROM flight_outcomes f
)
WHERE old_delay <> new_delay OR old_passengers <> new_passengers OR old_cancelled <> new_cancelled
