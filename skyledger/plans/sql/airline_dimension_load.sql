-- uses: valid_feed, valid_airlines
SELECT (row_number() OVER (ORDER BY source, upper(airline_code)))::INT AS airline_key,
       airline_code, airline_name, country, source
FROM (
    SELECT * FROM (
        SELECT src_order AS id, airline_spelling AS airline_code, airline_name,
               airline_country AS country, 'feed' AS source
        FROM valid_feed
        UNION ALL
        SELECT airline_id, airline_code, airline_name, country, 'oltp' FROM valid_airlines
    )
    QUALIFY row_number() OVER (PARTITION BY upper(airline_code) ORDER BY source, id) = 1
)
