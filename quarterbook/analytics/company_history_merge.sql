-- Dated versions of each company's name and business address.
WITH daily AS (
    SELECT cik, filed, name, countryba, stprba, cityba, [name, countryba, stprba, cityba] AS state
    FROM raw_sub WHERE cik IS NOT NULL AND filed IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY cik, filed ORDER BY
        adsh DESC NULLS LAST, name DESC NULLS LAST, countryba DESC NULLS LAST, stprba DESC NULLS LAST,
        cityba DESC NULLS LAST) = 1
),
starts AS (SELECT * FROM daily QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY cik ORDER BY filed))
SELECT cik, (row_number() OVER company)::INTEGER AS version_no, name, countryba, stprba, cityba, filed AS valid_from,
       lead(filed) OVER company AS valid_to, lead(filed) OVER company IS NULL AS is_current
FROM starts
WINDOW company AS (PARTITION BY cik ORDER BY filed)
