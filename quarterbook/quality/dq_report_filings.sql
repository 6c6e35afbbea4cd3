-- Failures per quarter of the rules on filings.
WITH filings AS (SELECT *, count(*) OVER (PARTITION BY source_file, adsh) AS copies FROM raw_sub),
results(table_name, source_file, result) AS (
    SELECT 'raw_sub', source_file, unnest([
        ('adsh', 'not_null', count(*) FILTER (adsh IS NULL)),
        ('cik', 'not_null', count(*) FILTER (cik IS NULL)),
        ('name', 'not_null', count(*) FILTER (name IS NULL)),
        ('wksi', 'not_null', count(*) FILTER (wksi IS NULL)),
        ('form', 'not_null', count(*) FILTER (form IS NULL)),
        ('period', 'not_null', count(*) FILTER (period IS NULL)),
        ('filed', 'not_null', count(*) FILTER (filed IS NULL)),
        ('accepted', 'not_null', count(*) FILTER (accepted IS NULL)),
        ('prevrpt', 'not_null', count(*) FILTER (prevrpt IS NULL)),
        ('detail', 'not_null', count(*) FILTER (detail IS NULL)),
        ('nciks', 'not_null', count(*) FILTER (nciks IS NULL)),
        ('source_file', 'not_null', count(*) FILTER (source_file IS NULL)),
        ('wksi', 'accepted_values', count(DISTINCT wksi)
            FILTER (wksi NOT IN (0, 1))),
        ('prevrpt', 'accepted_values', count(DISTINCT prevrpt)
            FILTER (prevrpt NOT IN (0, 1))),
        ('detail', 'accepted_values', count(DISTINCT detail)
            FILTER (detail NOT IN (0, 1))),
        ('fp', 'accepted_values', count(DISTINCT fp)
            FILTER (fp NOT IN ('FY', 'Q1', 'Q2', 'Q3', 'Q4', 'H1', 'H2', 'M9', 'T1', 'T2', 'T3', 'M8',
                            'CY'))),
        ('sic', 'between', count(*) FILTER (sic NOT BETWEEN 100 AND 9999)),
        ('fy', 'between', count(*) FILTER (fy NOT BETWEEN 1900 AND 2100)),
        ('nciks', 'between', count(*) FILTER (nciks < 1)),
        ('adsh', 'unique', count(DISTINCT adsh) FILTER (copies > 1)),
        ('countryba', 'regex', count(*) FILTER (NOT regexp_full_match(countryba::VARCHAR, '[A-Z]{2}'))),
        ('stprba', 'regex', count(*) FILTER (NOT regexp_full_match(stprba::VARCHAR, '[A-Z]{2}'))),
        ('stprinc', 'regex', count(*) FILTER (NOT regexp_full_match(stprinc::VARCHAR, '[A-Z]{2}'))),
        ('countryinc', 'regex', count(*) FILTER (NOT regexp_full_match(countryinc::VARCHAR, '[A-Z]{2,3}'))),
        ('zipba', 'regex', count(*) FILTER (NOT regexp_full_match(zipba::VARCHAR, '[0-9A-Za-z -]+'))),
        ('fye', 'regex', count(*) FILTER (NOT regexp_full_match(fye::VARCHAR, '(0?[1-9]|1[0-2])[0-3][0-9]'))),
        ('period', 'regex', count(*) FILTER (NOT regexp_full_match(period::VARCHAR, '[0-9]{8}'))),
        ('filed', 'regex', count(*) FILTER (NOT regexp_full_match(filed::VARCHAR, '[0-9]{8}'))),
        ('aciks', 'regex', count(*) FILTER (NOT regexp_full_match(aciks::VARCHAR, '[0-9 ]*')))
    ]) FROM filings GROUP BY source_file
)
SELECT source_file, result[1] AS column_name, result[2] AS rule, result[3] AS failures,
       result[3] = 0 AS passed
FROM results
