SELECT cancellation_id, c.flight_id, count(reported_at) AS reports,
       max(delay_minutes) AS max_delay_minutes, min(reported_at) AS first_reported_at
FROM flight_cancellations c
LEFT JOIN (SELECT DISTINCT * FROM flight_delays) d ON d.flight_id = c.flight_id
      AND reported_at BETWEEN cancelled_at - INTERVAL 6 HOUR AND cancelled_at
GROUP BY ALL
