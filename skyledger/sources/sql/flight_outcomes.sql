-- Every operational flight with what its child rows say about it.
SELECT *, coalesce(reported, observed, 0)::BIGINT AS delay,
       status IS NOT DISTINCT FROM 'CANCELLED' OR last_cancellation IS NOT NULL AS cancelled
FROM (
    SELECT f.*,
           (epoch_us(actual_departure) - epoch_us(scheduled_departure)) // 60000000 AS observed,
           (epoch_us(actual_arrival) - epoch_us(actual_departure)) // 60000000 AS duration,
           (SELECT max(delay_minutes) FROM flight_delays d
            WHERE d.flight_id = f.flight_id) AS reported,
           (SELECT count(*) FROM bookings b
            WHERE b.flight_id = f.flight_id AND upper(booking_status) = 'CONFIRMED') AS passengers,
           (SELECT max(cancellation_id) FROM flight_cancellations c
            WHERE c.flight_id = f.flight_id) AS last_cancellation
    FROM flights f
)
