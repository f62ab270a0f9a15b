-- uses: candidate_flights
SELECT DISTINCT date_key, flight_date AS full_date, day(flight_date)::INT AS day,
       month(flight_date)::INT AS month, monthname(flight_date) AS month_name,
       quarter(flight_date)::INT AS quarter, year(flight_date)::INT AS year,
       dayname(flight_date) AS day_name
FROM candidate_flights
