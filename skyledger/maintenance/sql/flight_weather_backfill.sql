-- uses: weather_response_decode
SELECT flight_id, response_id,
       ((epoch_us(scheduled_departure) - epoch_us(fetched_at)) // 60000000)::INT AS age_minutes,
       temperature, rainfall, wind_speed, weather_condition
FROM flights f
LEFT JOIN airports a ON a.airport_id = f.departure_airport_id
LEFT JOIN (FROM weather_response_decode WHERE outcome = 'ok') r
       ON upper(r.airport_code) = upper(a.airport_code)
      AND fetched_at BETWEEN scheduled_departure - INTERVAL 6 HOUR AND scheduled_departure
QUALIFY row_number() OVER (PARTITION BY flight_id ORDER BY fetched_at DESC, response_id DESC) = 1
