-- uses: synced_facts
SELECT row_number() OVER (ORDER BY source, src_order, flight_id) AS flight_key,
       flight_number, source, src_order, flight_id
FROM synced_facts
