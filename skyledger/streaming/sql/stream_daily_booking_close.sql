SELECT booking_date, count(*) FILTER (NOT late) AS accepted_bookings,
       count(*) FILTER (NOT late AND upper(booking_status) = 'CONFIRMED') AS confirmed_bookings,
       count(*) FILTER (late) AS late_bookings,
       (SELECT max(booked_at)::DATE FROM bookings) >= booking_date + 2 AS closed
FROM (
    SELECT booking_status, booked_at::DATE AS booking_date,
           max(booked_at::DATE) OVER (ORDER BY booking_id) >= booked_at::DATE + 2 AS late
    FROM bookings WHERE booked_at IS NOT NULL
)
GROUP BY booking_date
