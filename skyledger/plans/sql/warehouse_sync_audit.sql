-- uses: synced_facts, oltp_flight_extract, weather_dimension_load
WITH totals(source, rows_read, valid, stored, new) AS (
    SELECT 'feed', (SELECT count(*) FROM flight_feed), (SELECT count(*) FROM valid_feed), 0,
           (SELECT count(*) FROM synced_facts WHERE source = 'feed')
    UNION ALL
    SELECT 'weather', (SELECT count(*) FROM weather_responses),
           count(*), count(*) FILTER (source = 'feed'),
           count(DISTINCT weather_key) FILTER (source = 'weather')
    FROM weather_responses
    JOIN weather_response_decode USING (response_id)
    JOIN weather_dimension_load USING (temperature, rainfall, wind_speed, weather_condition)
    WHERE visibility = 10
    UNION ALL
    SELECT 'oltp', (SELECT count(*) FROM oltp_flight_extract), (SELECT count(*) FROM valid_flights),
           (SELECT count(*) FROM valid_flights o SEMI JOIN valid_feed f
            ON f.flight_number IS NOT DISTINCT FROM o.flight_number),
           (SELECT count(*) FROM synced_facts WHERE source = 'oltp')
)
SELECT 1 AS run_no, source, rows_read, rows_read - valid AS rejected, stored AS skipped_stored,
       valid - stored - new AS skipped_duplicate, new AS inserted
FROM totals
UNION ALL
SELECT 2, source, rows_read, rows_read - valid, valid, 0, 0 FROM totals
