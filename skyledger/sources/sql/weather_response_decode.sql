WITH bodies AS (
    SELECT DISTINCT response_id, airport_code, fetched_at, status_code,
           -- DuckDB's JSON reader also lets NaN, Infinity and trailing commas pass.
           CASE WHEN json_valid(body) AND NOT regexp_matches(
               regexp_replace(body, '"([^"\\]|\\.)*"', '""', 'g'), '(?i)nan|inf|,\s*[}\]]'
           ) THEN body END AS document
    FROM weather_responses
),
fields AS (
    SELECT *, list_transform(
        ['temperature_2m', 'precipitation', 'wind_speed_10m', 'weather_code'],
        lambda key: CASE
            WHEN coalesce(json_type(document, '$.current.' || key), 'NULL') = 'NULL' THEN '0'
            WHEN json_type(document, '$.current.' || key) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                THEN json_extract_string(document, '$.current.' || key)
        END) AS written
    FROM bodies
),
judged AS (
    SELECT *,
           try_cast(round(try_cast(written[1] AS DECIMAL(38, 24)), 2) AS DECIMAL(5, 2)) AS t,
           try_cast(round(try_cast(written[2] AS DECIMAL(38, 24)), 2) AS DECIMAL(6, 2)) AS r,
           try_cast(round(try_cast(written[3] AS DECIMAL(38, 24)), 2) AS DECIMAL(6, 2)) AS w,
           try_cast(written[4] AS DOUBLE) AS code,
           CASE WHEN status_code IS DISTINCT FROM 200 THEN 'http_error'
                WHEN json_type(document, '$.current') IS DISTINCT FROM 'OBJECT' THEN 'bad_body'
                WHEN t IS NULL OR r IS NULL OR w IS NULL OR code IS NULL THEN 'bad_value'
                ELSE 'ok' END AS outcome
    FROM fields
)
SELECT response_id, airport_code, fetched_at, outcome,
       if(outcome = 'ok', t, NULL) AS temperature,
       if(outcome = 'ok', r, NULL) AS rainfall,
       if(outcome = 'ok', w, NULL) AS wind_speed,
       CASE WHEN outcome <> 'ok' THEN NULL
            WHEN code IN (2, 3) THEN 'Cloudy'
            WHEN code IN (45, 48) THEN 'Foggy'
            WHEN code IN (51, 61, 63, 80) THEN 'Rain'
            WHEN code = 95 THEN 'Thunderstorm'
            ELSE 'Clear' END AS weather_condition
FROM judged
