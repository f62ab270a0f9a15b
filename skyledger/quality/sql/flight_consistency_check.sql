-- uses: flight_outcomes
SELECT * FROM (
    SELECT flight_id, unnest([
        if(actual_arrival <= actual_departure, 'arrival_not_after_departure', NULL),
        if(actual_arrival IS NOT NULL AND actual_departure IS NULL, 'arrival_without_departure', NULL),
        if(actual_departure IS NOT NULL AND cancelled, 'cancelled_but_departed', NULL),
        if(last_cancellation IS NOT NULL AND status IS DISTINCT FROM 'CANCELLED',
           'record_without_status', NULL),
        if(last_cancellation IS NULL AND status = 'CANCELLED', 'status_without_record', NULL),
        if(abs(reported - observed) > 15, 'delay_mismatch', NULL),
        if((SELECT count(passenger_id) > count(DISTINCT passenger_id) FROM bookings b
            WHERE b.flight_id = f.flight_id AND upper(booking_status) = 'CONFIRMED'),
           'double_booked', NULL)
    ]) AS issue, status
    FROM flight_outcomes f
)
WHERE issue IS NOT NULL
