-- The final company directory.
SELECT cik, filed, adsh, name, sic, countryba, cityba
FROM raw_sub
WHERE cik IS NOT NULL AND adsh IS NOT NULL AND filed IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY cik ORDER BY
    filed DESC NULLS LAST, adsh DESC NULLS LAST, name DESC NULLS LAST, sic DESC NULLS LAST,
    countryba DESC NULLS LAST, cityba DESC NULLS LAST) = 1
