-- uses: feed_winners
WITH texts AS (
    SELECT src_order, json_array(*COLUMNS(* EXCLUDE (src_order, file_name, received_at))) AS raw
    FROM flight_feed
)
SELECT s.src_order, s.flight_number, k.src_order AS kept_src_order,
       CASE WHEN s.flight_date <> k.flight_date THEN 'other_date'
            WHEN st.raw = kt.raw THEN 'copy' ELSE 'conflict' END AS reason,
       s.delay_minutes::BIGINT - k.delay_minutes AS delay_change
FROM valid_feed s
JOIN feed_winners k ON k.flight_number IS NOT DISTINCT FROM s.flight_number AND k.src_order < s.src_order
JOIN texts st ON st.src_order = s.src_order
JOIN texts kt ON kt.src_order = k.src_order
