-- uses: feed_winners
WITH facts AS (SELECT *, (delay_minutes > 15 OR cancelled_flag)::INT AS disrupted FROM feed_winners)
SELECT weather_condition, count(*) AS flights, avg(delay_minutes) AS avg_delay_minutes,
       100 * avg(cancelled_flag::INT) AS cancelled_pct, 100 * avg(1 - disrupted) AS on_time_pct,
       avg(visibility)::DOUBLE AS avg_visibility, avg(wind_speed)::DOUBLE AS avg_wind_speed,
       avg(disrupted) / (SELECT nullif(avg(disrupted), 0) FROM facts WHERE weather_condition = 'Clear')
           AS disruption_ratio
FROM facts
GROUP BY weather_condition
