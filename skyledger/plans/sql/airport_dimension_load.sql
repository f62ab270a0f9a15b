-- uses: valid_feed, valid_airports
WITH mentions AS (
    SELECT src_order AS id, 1 AS place, origin_airport AS code FROM valid_feed
    UNION ALL
    SELECT src_order, 2, destination_airport FROM valid_feed
),
members AS (
    SELECT * FROM (
        SELECT id, place, code AS airport_code, code || ' Airport' AS airport_name, code AS city,
               'Unknown' AS country, 'feed' AS source
        FROM mentions
        UNION ALL
        SELECT airport_id, 1, airport_code, airport_name, city, country, 'oltp' FROM valid_airports
    )
    QUALIFY row_number() OVER (PARTITION BY upper(airport_code) ORDER BY source, id, place) = 1
)
SELECT (row_number() OVER (ORDER BY source, upper(airport_code)))::INT AS airport_key,
       airport_code, airport_name, city, country, source
FROM members
