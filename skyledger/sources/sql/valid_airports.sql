SELECT * FROM airports
WHERE length(airport_code) <= 10 AND length(airport_name) <= 150
  AND coalesce(length(city), 0) <= 100 AND coalesce(length(country), 0) <= 100
