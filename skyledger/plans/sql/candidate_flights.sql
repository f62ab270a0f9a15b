-- uses: valid_feed, valid_flights
SELECT 'feed' AS source, * FROM valid_feed
UNION ALL BY NAME
SELECT 'oltp' AS source, * FROM valid_flights
