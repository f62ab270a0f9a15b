SELECT flight_id, airline_id, scheduled_departure, count(*) AS bookings,
       count(*) FILTER (upper(booking_status) = 'CONFIRMED') AS passenger_count,
       max(booked_at) AS last_booked_at
FROM bookings JOIN flights USING (flight_id)
GROUP BY ALL
