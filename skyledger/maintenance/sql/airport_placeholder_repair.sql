-- uses: airport_dimension_load
WITH listed AS (
    SELECT * FROM valid_airports
    QUALIFY row_number() OVER (PARTITION BY upper(airport_code) ORDER BY airport_id) = 1
)
SELECT airport_key, m.airport_code,
       if(airport_id IS NULL, m.airport_name, l.airport_name) AS airport_name,
       if(airport_id IS NULL, m.city, l.city) AS city,
       if(airport_id IS NULL, m.country, l.country) AS country,
       CASE WHEN source = 'oltp' THEN 'kept' WHEN airport_id IS NULL THEN 'placeholder'
            ELSE 'repaired' END AS action
FROM airport_dimension_load m
LEFT JOIN listed l ON upper(l.airport_code) = upper(m.airport_code)
