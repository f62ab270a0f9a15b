-- uses: oltp_flight_extract, valid_airlines, valid_airports
WITH texts(table_name, row_id, column_name, raw_value, required, longest) AS (
    SELECT 'airlines', airline_id, unnest(['airline_code', 'airline_name', 'country']),
           unnest([airline_code, airline_name, country]), unnest([true, true, false]),
           unnest([10, 100, 100])
    FROM airlines
    UNION ALL
    SELECT 'airports', airport_id, unnest(['airport_code', 'airport_name', 'city', 'country']),
           unnest([airport_code, airport_name, city, country]), unnest([true, true, false, false]),
           unnest([10, 150, 100, 100])
    FROM airports
),
flight_findings AS (
    SELECT flight_id, unnest([
        ['airline_code', if(airline_id IN (SELECT airline_id FROM valid_airlines), NULL, 'invalid_parent'),
         airline_code],
        ['origin_code',
         if(departure_airport_id IN (SELECT airport_id FROM valid_airports), NULL, 'invalid_parent'),
         origin_code],
        ['destination_code',
         if(arrival_airport_id IN (SELECT airport_id FROM valid_airports), NULL, 'invalid_parent'),
         destination_code],
        ['scheduled_departure', if(e.scheduled_departure IS NULL, 'missing', NULL), NULL],
        ['flight_number',
         if(length(regexp_replace(e.flight_number, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')) > 20,
            'too_long', NULL),
         e.flight_number],
        ['delay_minutes', if(try_cast(delay_minutes AS INT) IS NULL, 'out_of_range', NULL),
         delay_minutes::VARCHAR],
        ['calculated_duration', if(try_cast(calculated_duration AS INT) IS NULL, 'out_of_range', NULL),
         calculated_duration::VARCHAR],
        ['passenger_count', if(try_cast(passenger_count AS INT) IS NULL, 'out_of_range', NULL),
         passenger_count::VARCHAR]
    ]) AS finding
    FROM oltp_flight_extract e JOIN flights USING (flight_id)
)
SELECT table_name, row_id, column_name, if(raw_value IS NULL, 'missing', 'too_long') AS violation, raw_value
FROM texts
WHERE (required AND raw_value IS NULL) OR length(raw_value) > longest
UNION ALL
SELECT 'flights', flight_id, finding[1], finding[2], finding[3]
FROM flight_findings
WHERE finding[2] IS NOT NULL
