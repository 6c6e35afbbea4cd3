-- The filings in the landed files, matched by header name and typed.
WITH records AS (
    SELECT l.source_file, l.delivery_id, l.file_name, l.line_no,
           string_split(h.content, chr(9)) AS names, string_split(l.content, chr(9)) AS fields
    FROM tsv_lines l JOIN tsv_lines h ON h.delivery_id = l.delivery_id AND h.file_name = l.file_name AND h.line_no = 1
    WHERE l.file_name = 'sub.txt' AND l.line_no > 1 AND l.content <> ''
),
parsed AS (
    SELECT *,
           [CASE WHEN regexp_full_match(f, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
                 THEN try_cast(f AS DECIMAL(38, 10)) END FOR f IN fields] AS numbers,
           [CASE WHEN n % 1 = 0 THEN n END FOR n IN numbers] AS wholes
    FROM records
)
SELECT delivery_id, line_no,
       nullif(fields[list_position(names, 'adsh')], '') AS "adsh",
       try_cast(wholes[list_position(names, 'cik')] AS BIGINT) AS "cik",
       nullif(fields[list_position(names, 'name')], '') AS "name",
       try_cast(wholes[list_position(names, 'sic')] AS INTEGER) AS "sic",
       nullif(fields[list_position(names, 'countryba')], '') AS "countryba",
       nullif(fields[list_position(names, 'stprba')], '') AS "stprba",
       nullif(fields[list_position(names, 'cityba')], '') AS "cityba",
       nullif(fields[list_position(names, 'zipba')], '') AS "zipba",
       nullif(fields[list_position(names, 'bas1')], '') AS "bas1",
       nullif(fields[list_position(names, 'bas2')], '') AS "bas2",
       nullif(fields[list_position(names, 'baph')], '') AS "baph",
       nullif(fields[list_position(names, 'countryma')], '') AS "countryma",
       nullif(fields[list_position(names, 'stprma')], '') AS "stprma",
       nullif(fields[list_position(names, 'cityma')], '') AS "cityma",
       nullif(fields[list_position(names, 'zipma')], '') AS "zipma",
       nullif(fields[list_position(names, 'mas1')], '') AS "mas1",
       nullif(fields[list_position(names, 'mas2')], '') AS "mas2",
       nullif(fields[list_position(names, 'countryinc')], '') AS "countryinc",
       nullif(fields[list_position(names, 'stprinc')], '') AS "stprinc",
       try_cast(wholes[list_position(names, 'ein')] AS BIGINT) AS "ein",
       nullif(fields[list_position(names, 'former')], '') AS "former",
       try_cast(wholes[list_position(names, 'changed')] AS INTEGER) AS "changed",
       nullif(fields[list_position(names, 'afs')], '') AS "afs",
       try_cast(wholes[list_position(names, 'wksi')] AS INTEGER) AS "wksi",
       try_cast(wholes[list_position(names, 'fye')] AS INTEGER) AS "fye",
       nullif(fields[list_position(names, 'form')], '') AS "form",
       try_cast(wholes[list_position(names, 'period')] AS INTEGER) AS "period",
       try_cast(wholes[list_position(names, 'fy')] AS INTEGER) AS "fy",
       nullif(fields[list_position(names, 'fp')], '') AS "fp",
       try_cast(wholes[list_position(names, 'filed')] AS INTEGER) AS "filed",
       nullif(fields[list_position(names, 'accepted')], '') AS "accepted",
       try_cast(wholes[list_position(names, 'prevrpt')] AS INTEGER) AS "prevrpt",
       try_cast(wholes[list_position(names, 'detail')] AS INTEGER) AS "detail",
       nullif(fields[list_position(names, 'instance')], '') AS "instance",
       try_cast(wholes[list_position(names, 'nciks')] AS BIGINT) AS "nciks",
       nullif(fields[list_position(names, 'aciks')], '') AS "aciks",
       source_file
FROM parsed
