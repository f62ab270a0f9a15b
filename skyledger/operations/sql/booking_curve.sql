WITH weeks AS (
    SELECT airline_id,
           if(booked_at::DATE > scheduled_departure::DATE, -1,
              (scheduled_departure::DATE - booked_at::DATE) // 7)::INT AS weeks_before,
           count(*) FILTER (upper(booking_status) = 'CONFIRMED') AS confirmed,
           count(*) FILTER (upper(booking_status) = 'CANCELLED') AS cancelled,
           count(*) - confirmed - cancelled AS other
    FROM bookings JOIN flights USING (flight_id)
    WHERE booked_at IS NOT NULL AND scheduled_departure IS NOT NULL AND airline_id IS NOT NULL
    GROUP BY 1, 2
)
SELECT *,
       (sum(confirmed) OVER (PARTITION BY airline_id ORDER BY weeks_before DESC))::BIGINT
           AS confirmed_so_far,
       confirmed_so_far / nullif(sum(confirmed) OVER (PARTITION BY airline_id), 0) AS share_so_far
FROM weeks
