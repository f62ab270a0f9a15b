-- uses: airline_routes
WITH RECURSIVE links AS (
    SELECT airline_id, source, target FROM airline_routes
    UNION SELECT airline_id, target, source FROM airline_routes
),
reach(airline_id, airport_id, other) AS (
    SELECT airline_id, source, source FROM links
    UNION
    SELECT r.airline_id, l.target, r.other
    FROM reach r JOIN links l ON l.airline_id = r.airline_id AND l.source = r.airport_id
    WHERE r.other < l.target
)
SELECT airline_id, airport_id, min(other) AS component_id,
       count(*) OVER (PARTITION BY airline_id, min(other)) AS component_size
FROM reach
GROUP BY airline_id, airport_id
