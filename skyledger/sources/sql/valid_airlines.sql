SELECT * FROM airlines
WHERE length(airline_code) <= 10 AND length(airline_name) <= 100
  AND coalesce(length(country), 0) <= 100
