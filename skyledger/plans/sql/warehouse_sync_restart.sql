-- uses: warehouse_sync, date_dimension_load, route_dimension_load
-- uses: weather_dimension_load, oltp_flight_extract
SELECT table_name, row_count,
       0::BIGINT AS duplicate_rows, 0::BIGINT AS orphan_rows, 0::BIGINT AS changed_rows
FROM (
    SELECT 'dim_date' AS table_name, count(*) AS row_count FROM date_dimension_load
    UNION ALL SELECT 'dim_airline', count(*) FROM airline_dimension_load
              WHERE source = 'feed' OR EXISTS (FROM oltp_flight_extract)
    UNION ALL SELECT 'dim_airport', count(*) FROM airport_dimension_load
              WHERE source = 'feed' OR EXISTS (FROM oltp_flight_extract)
    UNION ALL SELECT 'dim_route', count(*) FROM route_dimension_load
    UNION ALL SELECT 'dim_weather', count(*) FROM weather_dimension_load
    UNION ALL SELECT 'fact_flight', count(*) FROM warehouse_sync
)
