-- uses: valid_feed
WITH files AS (
    SELECT f.file_name, count(*) AS total_rows,
           count(*) FILTER (v.src_order IS NULL) AS invalid_rows,
           min(f.src_order) FILTER (v.src_order IS NULL) AS first_invalid_order,
           invalid_rows = 0 AS accepted
    FROM flight_feed f LEFT JOIN valid_feed v ON v.src_order = f.src_order
    GROUP BY f.file_name
),
winners AS (
    SELECT arg_min(file_name, src_order) AS file_name
    FROM valid_feed JOIN files USING (file_name)
    WHERE accepted
    GROUP BY flight_number
)
SELECT *, (SELECT count(*) FROM winners w WHERE w.file_name = f.file_name) AS facts_inserted
FROM files f
