-- uses: feed_winners
SELECT origin_code, measure, count(*) AS flights,
       if(min(x) < max(x) AND min(y) < max(y), corr(y, x), NULL) AS correlation,
       if(min(x) < max(x), regr_slope(y, x), NULL) AS slope,
       if(min(x) < max(x), regr_intercept(y, x), NULL) AS intercept
FROM (
    SELECT origin_code, delay_minutes::DOUBLE AS y,
           unnest(['temperature', 'rainfall', 'wind_speed', 'visibility']) AS measure,
           unnest([temperature, rainfall, wind_speed, visibility])::DOUBLE AS x
    FROM feed_winners WHERE NOT cancelled_flag
)
WHERE x IS NOT NULL
GROUP BY origin_code, measure
HAVING count(*) >= 30
