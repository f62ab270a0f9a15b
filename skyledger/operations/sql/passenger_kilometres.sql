-- uses: flight_outcomes
WITH positions AS (
    SELECT airport_id, [cos(radians(lat)) * cos(radians(lon)), cos(radians(lat)) * sin(radians(lon)),
                        sin(radians(lat))] AS point
    FROM airports JOIN weather_locations USING (airport_code)
)
SELECT airline_id, strftime(scheduled_departure, '%Y%m')::INT AS month_key, count(*) AS flights,
       count(km) AS located_flights, coalesce(sum(km), 0) AS flight_km,
       coalesce(sum(km * passengers), 0) AS passenger_km
FROM (
    SELECT f.*, 2 * 6371 * asin(list_distance(o.point, d.point) / 2) AS km
    FROM flight_outcomes f
    LEFT JOIN positions o ON o.airport_id = departure_airport_id
    LEFT JOIN positions d ON d.airport_id = arrival_airport_id
    WHERE NOT cancelled AND airline_id IS NOT NULL AND scheduled_departure IS NOT NULL
)
GROUP BY ALL
