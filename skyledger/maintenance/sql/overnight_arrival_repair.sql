-- uses: feed_winners
SELECT w.flight_number, w.departure_time, w.arrival_time AS old_arrival_time,
       w.arrival_time + INTERVAL 1 DAY AS new_arrival_time,
       date_sub('minute', w.departure_time, new_arrival_time)::INT AS elapsed_minutes,
       abs(elapsed_minutes::BIGINT - w.flight_duration_minutes) <= 1 AS matches_duration
FROM feed_winners w JOIN feed_values USING (src_order)
WHERE clocks[2] < clocks[1]
