WITH polls AS (
    SELECT *, status_code IS DISTINCT FROM 200 AS failed,
           row_number() OVER w AS place, lead(fetched_at) OVER w AS next_at
    FROM (SELECT DISTINCT response_id, airport_code, fetched_at, status_code FROM weather_responses)
    WINDOW w AS (PARTITION BY airport_code ORDER BY fetched_at, response_id)
)
SELECT arg_min(response_id, place) AS first_response_id, airport_code,
       min(fetched_at) AS started_at, max(fetched_at) AS last_failed_at, count(*) AS failures,
       arg_max_null(next_at, place) AS recovered_at
FROM (
    SELECT *, place - row_number() OVER (PARTITION BY airport_code ORDER BY place) AS run
    FROM polls WHERE failed
)
GROUP BY airport_code, run
