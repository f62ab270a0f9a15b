-- uses: valid_feed
SELECT * FROM valid_feed
QUALIFY row_number() OVER (PARTITION BY flight_number ORDER BY src_order) = 1
