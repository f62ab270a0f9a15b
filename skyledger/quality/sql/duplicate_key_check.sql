-- uses: feed_values
SELECT table_name, key_value, count(*) AS row_count, min(id) AS first_id, max(id) AS last_id
FROM (
    SELECT 'airlines' AS table_name, upper(airline_code) AS key_value, airline_id AS id
    FROM airlines WHERE airline_code IS NOT NULL
    UNION ALL
    SELECT 'airports', upper(airport_code), airport_id FROM airports WHERE airport_code IS NOT NULL
    UNION ALL
    SELECT 'flights', regexp_replace(flight_number, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'),
           flight_id
    FROM flights
    UNION ALL
    SELECT 'flight_feed', stripped_number, src_order FROM feed_values
)
GROUP BY ALL
HAVING count(*) > 1
