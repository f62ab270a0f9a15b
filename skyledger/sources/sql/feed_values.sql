-- Every feed row with its text read as values. Numbers are left unrounded, and those too large
-- for any column stand as 1e11.
WITH present AS (
    SELECT src_order,
           CASE WHEN COLUMNS(* EXCLUDE (src_order, file_name, received_at)) NOT IN (
               '', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>',
               '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'
           ) THEN COLUMNS(* EXCLUDE (src_order, file_name, received_at)) END
    FROM flight_feed
),
parsed AS (
    SELECT *,
           trim(flight_date, ' ') AS date_text,
           CASE WHEN regexp_full_match(date_text, '\d{4}(-\d\d?-|/\d\d?/)\d\d?|\d\d?/\d\d?/\d{4}')
                THEN try_strptime(
                    regexp_replace(replace(date_text, '/', '-'), '^(\d\d?-\d\d?)-(\d{4})$', '\2-\1'),
                    '%Y-%m-%d')::DATE
           END AS any_day,
           list_transform([trim(departure_time, ' '), trim(arrival_time, ' ')], lambda t: CASE
               WHEN regexp_full_match(t, '([01]?\d|2[0-3]):[0-5]\d(:[0-5]\d)?')
                   THEN try_strptime(t, ['%H:%M', '%H:%M:%S'])::TIME
               WHEN regexp_full_match(t, '(0?[1-9]|1[0-2]):[0-5]\d(:[0-5]\d)? [AaPp][Mm]')
                   THEN try_strptime(upper(t), ['%I:%M %p', '%I:%M:%S %p'])::TIME
           END) AS clocks,
           list_transform(
               [departure_delay_minutes, flight_duration_minutes,
                temperature, rainfall, wind_speed, visibility],
               lambda n: CASE
                   WHEN NOT regexp_full_match(n, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *') THEN NULL
                   WHEN abs(try_cast(n AS DOUBLE)) < 1e-20 THEN
                       if(regexp_matches(n, '^[^eE]*[1-9]'), 0.00000000000000000001, 0)::DECIMAL(38, 24)
                   WHEN abs(try_cast(n AS DOUBLE)) < 1e11 THEN try_cast(trim(n) AS DECIMAL(38, 24))
                   WHEN n IS NOT NULL THEN 100000000000::DECIMAL(38, 24)
               END) AS numbers
    FROM present
)
SELECT * EXCLUDE (date_text, any_day),
       CASE WHEN year(any_day) BETWEEN 1678 AND 2261 THEN any_day END AS day,
       regexp_replace(flight_number, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS stripped_number
FROM parsed
