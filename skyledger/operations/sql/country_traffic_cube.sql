-- uses: flight_outcomes
SELECT grouping(a.country, o.country, d.country)::INT AS rolled_up, a.country AS airline_country,
       o.country AS origin_country, d.country AS destination_country, count(*) AS flights,
       count(*) FILTER (o.country = d.country) AS domestic_flights,
       sum(passengers)::BIGINT AS passengers
FROM flight_outcomes
JOIN airlines a USING (airline_id)
JOIN airports o ON o.airport_id = departure_airport_id
JOIN airports d ON d.airport_id = arrival_airport_id
WHERE NOT cancelled
GROUP BY CUBE (a.country, o.country, d.country)
HAVING count(*) > 0
