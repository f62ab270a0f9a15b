-- uses: valid_feed
WITH days AS (
    SELECT airline_code, flight_date, airline_name, airline_country AS country FROM valid_feed
    QUALIFY row_number() OVER (PARTITION BY airline_code, flight_date ORDER BY src_order DESC) = 1
),
starts AS (
    SELECT * FROM days
    WINDOW w AS (PARTITION BY airline_code ORDER BY flight_date)
    QUALIFY airline_name IS DISTINCT FROM lag(airline_name) OVER w
         OR country IS DISTINCT FROM lag(country) OVER w
)
SELECT airline_code, (row_number() OVER w)::INT AS version_no, airline_name, country,
       flight_date AS valid_from, lead(flight_date) OVER w AS valid_to,
       valid_to IS NULL AS is_current
FROM starts
WINDOW w AS (PARTITION BY airline_code ORDER BY flight_date)
