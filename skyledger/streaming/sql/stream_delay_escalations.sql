SELECT flight_id, threshold, reported_at AS alerted_at, delay_minutes
FROM (SELECT *, unnest([15, 60, 180]) AS threshold FROM flight_delays)
WHERE delay_minutes > threshold AND flight_id IS NOT NULL AND reported_at IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY flight_id, threshold ORDER BY reported_at, delay_minutes DESC) = 1
