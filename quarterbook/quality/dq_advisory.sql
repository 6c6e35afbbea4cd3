-- Filing fields that break one of the five advisory formats.
SELECT source_file, adsh, 'baph' AS column_name, 'regex' AS rule, baph AS bad_value
FROM raw_sub WHERE NOT regexp_full_match(baph, '[0-9 ()+-]+')
UNION ALL
SELECT source_file, adsh, 'ein', 'between', ein::VARCHAR
FROM raw_sub WHERE ein NOT BETWEEN 1 AND 999999999
UNION ALL
SELECT source_file, adsh, 'afs', 'accepted_values', afs
FROM raw_sub WHERE afs NOT IN ('1-LAF', '2-ACC', '3-SRA', '4-NON', '5-SML')
UNION ALL
SELECT source_file, adsh, 'form', 'regex', form
FROM raw_sub WHERE NOT regexp_full_match(form, '[A-Za-z0-9-]+(/A)?')
UNION ALL
SELECT source_file, adsh, 'accepted', 'regex', accepted
FROM raw_sub WHERE NOT regexp_full_match(accepted, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d+)?')
