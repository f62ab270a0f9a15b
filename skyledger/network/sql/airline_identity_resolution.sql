-- uses: valid_feed
WITH RECURSIVE pairs AS (
    SELECT DISTINCT upper(regexp_replace(COLUMNS(*), '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'))
    FROM (
        SELECT airline_code AS code, airline_name AS name FROM valid_feed
        UNION SELECT airline_code, airline_name FROM airlines
    )
),
named AS (SELECT * FROM pairs WHERE code <> '' AND name <> ''),
reach(code, other) AS (
    SELECT code, code FROM named
    UNION
    SELECT b.code, r.other FROM reach r JOIN named a USING (code) JOIN named b USING (name)
),
carriers AS (SELECT code, min(other) AS carrier_code FROM reach GROUP BY code)
SELECT code AS airline_code, carrier_code, carrier_codes, carrier_names
FROM carriers JOIN (
    SELECT carrier_code, count(DISTINCT code) AS carrier_codes, count(DISTINCT name) AS carrier_names
    FROM carriers JOIN named USING (code) GROUP BY carrier_code
) USING (carrier_code)
