-- Filing fields that break their format.
WITH cells AS (
    SELECT 'raw_sub' AS table_name, source_file, adsh,
           unnest(['countryba', 'stprba', 'stprinc', 'countryinc', 'zipba', 'fye', 'period', 'filed', 'aciks']) AS column_name,
           unnest([countryba::VARCHAR, stprba::VARCHAR, stprinc::VARCHAR, countryinc::VARCHAR, zipba::VARCHAR, fye::VARCHAR,
                   period::VARCHAR, filed::VARCHAR, aciks::VARCHAR]) AS cell
    FROM raw_sub
),
formats(column_name, pattern) AS (
    VALUES ('countryba', '[A-Z]{2}'), ('stprba', '[A-Z]{2}'), ('stprinc', '[A-Z]{2}'), ('countryinc', '[A-Z]{2,3}'),
           ('zipba', '[0-9A-Za-z -]+'), ('fye', '(0?[1-9]|1[0-2])[0-3][0-9]'), ('period', '[0-9]{8}'),
           ('filed', '[0-9]{8}'), ('aciks', '[0-9 ]*')
)
SELECT column_name, source_file, adsh, cell AS bad_value
FROM cells JOIN formats USING (column_name)
WHERE NOT regexp_full_match(cell, pattern)
