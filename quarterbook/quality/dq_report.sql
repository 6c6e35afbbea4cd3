-- Failures per quarter of the rules on values, statement lines and taxonomy.
WITH results(table_name, source_file, result) AS (
    SELECT 'raw_num', source_file, unnest([
        ('adsh', 'not_null', count(*) FILTER (adsh IS NULL)),
        ('tag', 'not_null', count(*) FILTER (tag IS NULL)),
        ('ddate', 'not_null', count(*) FILTER (ddate IS NULL)),
        ('uom', 'not_null', count(*) FILTER (uom IS NULL)),
        ('qtrs', 'between', count(*) FILTER (qtrs < 0))
    ]) FROM raw_num GROUP BY source_file
    UNION ALL
    SELECT 'raw_pre', source_file, unnest([
        ('adsh', 'not_null', count(*) FILTER (adsh IS NULL)),
        ('report', 'not_null', count(*) FILTER (report IS NULL)),
        ('line', 'not_null', count(*) FILTER (line IS NULL)),
        ('tag', 'not_null', count(*) FILTER (tag IS NULL)),
        ('version', 'not_null', count(*) FILTER (version IS NULL)),
        ('stmt', 'accepted_values', count(DISTINCT stmt)
            FILTER (stmt NOT IN ('BS', 'IS', 'CF', 'EQ', 'CI', 'UN', 'CP', 'SI'))),
        ('inpth', 'accepted_values', count(DISTINCT inpth)
            FILTER (inpth NOT IN (0, 1))),
        ('plabel', 'length_between', count(*) FILTER (length(plabel) NOT BETWEEN 1 AND 512))
    ]) FROM raw_pre GROUP BY source_file
    UNION ALL
    SELECT 'raw_tag', source_file, unnest([
        ('tag', 'not_null', count(*) FILTER (tag IS NULL)),
        ('version', 'not_null', count(*) FILTER (version IS NULL)),
        ('custom', 'not_null', count(*) FILTER (custom IS NULL)),
        ('abstract', 'not_null', count(*) FILTER (abstract IS NULL)),
        ('datatype', 'not_null', count(*) FILTER (datatype IS NULL)),
        ('iord', 'not_null', count(*) FILTER (iord IS NULL)),
        ('tlabel', 'not_null', count(*) FILTER (tlabel IS NULL)),
        ('custom', 'accepted_values', count(DISTINCT custom)
            FILTER (custom NOT IN (0, 1))),
        ('abstract', 'accepted_values', count(DISTINCT abstract)
            FILTER (abstract NOT IN (0, 1))),
        ('iord', 'accepted_values', count(DISTINCT iord)
            FILTER (iord NOT IN ('I', 'D'))),
        ('crdr', 'accepted_values', count(DISTINCT crdr)
            FILTER (crdr NOT IN ('C', 'D'))),
        ('datatype', 'accepted_values', count(DISTINCT datatype)
            FILTER (datatype NOT IN ('monetary', 'shares', 'perShare', 'percent', 'integer', 'decimal', 'area', 'pure', 'mass',
                                  'monetaryPerVolume')))
    ]) FROM raw_tag GROUP BY source_file
)
SELECT table_name, source_file, result[1] AS column_name, result[2] AS rule, result[3] AS failures,
       result[3] = 0 AS passed
FROM results
