-- uses: candidate_flights, airport_dimension_load
SELECT (row_number() OVER (ORDER BY r.source, origin_code, destination_code))::INT AS route_key,
       o.airport_key AS origin_airport_key, d.airport_key AS destination_airport_key, r.*
FROM (SELECT origin_code, destination_code, min(source) AS source FROM candidate_flights GROUP BY ALL) r
JOIN airport_dimension_load o ON upper(o.airport_code) = origin_code
JOIN airport_dimension_load d ON upper(d.airport_code) = destination_code
