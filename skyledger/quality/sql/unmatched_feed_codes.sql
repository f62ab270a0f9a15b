-- uses: feed_values
WITH mentioned AS (
    SELECT src_order, file_name, unnest(['airline', 'airport', 'airport']) AS kind,
           upper(unnest([v.airline_code, v.origin_airport, v.destination_airport])) AS code
    FROM feed_values v JOIN flight_feed USING (src_order)
),
known(kind, code) AS (
    SELECT 'airline', upper(airline_code) FROM airlines
    UNION SELECT 'airport', upper(airport_code) FROM airports
)
SELECT *, EXISTS (
           FROM known k
           WHERE k.kind = u.kind
             AND k.code = regexp_replace(u.code, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')
       ) AS known_when_stripped
FROM (
    SELECT kind, code, count(*) AS mentions, count(DISTINCT file_name) AS files,
           min(src_order) AS first_src_order
    FROM mentioned ANTI JOIN known USING (kind, code)
    WHERE code IS NOT NULL
    GROUP BY ALL
) u
