-- uses: repaired_feed, valid_feed
WITH still_broken AS (
    SELECT src_order, count(*)::INT AS violations_left
    FROM <feed_quarantine with flight_feed = repaired_feed> GROUP BY ALL
),
now_valid AS MATERIALIZED (FROM <valid_feed with flight_feed = repaired_feed>),
judged AS (
    SELECT *, CASE
        WHEN EXISTS (FROM valid_feed s WHERE s.flight_number IS NOT DISTINCT FROM n.flight_number)
            THEN 'skipped_stored'
        WHEN src_order > min(src_order) OVER (PARTITION BY flight_number) THEN 'skipped_duplicate'
        ELSE 'inserted' END AS outcome
    FROM now_valid n
),
airline_names AS (
    SELECT airline_code, arg_min(airline_name, (turn, src_order)) AS airline_name
    FROM (SELECT 1 AS turn, * FROM valid_feed UNION ALL SELECT 2, * FROM now_valid) GROUP BY ALL
),
new_facts AS (
    SELECT src_order, flight_number, date_key, airline_code, a.airline_name, origin_code, destination_code,
           delay_minutes, cancelled_flag, temperature, rainfall, wind_speed, visibility, weather_condition
    FROM judged JOIN airline_names a USING (airline_code) WHERE outcome = 'inserted'
)
SELECT src_order, coalesce(outcome, 'still_invalid') AS outcome,
       coalesce(violations_left, 0) AS violations_left, new_facts.* EXCLUDE (src_order)
FROM (SELECT src_order FROM repaired_feed)
LEFT JOIN still_broken USING (src_order)
LEFT JOIN (SELECT src_order, outcome FROM judged) USING (src_order)
LEFT JOIN new_facts USING (src_order)
