-- uses: synced_facts
SELECT year(flight_date)::INT AS year, month(flight_date)::INT AS month, count(*) AS flights,
       count(DISTINCT airline_code) AS airlines,
       count(DISTINCT (origin_code, destination_code)) AS routes,
       count(*) FILTER (coalesce(temperature, rainfall, wind_speed, visibility) IS NOT NULL
                        OR weather_condition IS NOT NULL) AS flights_with_weather,
       coalesce(sum(passenger_count), 0)::BIGINT AS passengers,
       min(flight_date) AS first_date, max(flight_date) AS last_date
FROM synced_facts
GROUP BY ALL
