-- The reported values in the landed files, matched by header name and typed.
WITH records AS (
    SELECT l.source_file, l.delivery_id, l.file_name, l.line_no,
           string_split(h.content, chr(9)) AS names, string_split(l.content, chr(9)) AS fields
    FROM tsv_lines l JOIN tsv_lines h ON h.delivery_id = l.delivery_id AND h.file_name = l.file_name AND h.line_no = 1
    WHERE l.file_name = 'num.txt' AND l.line_no > 1 AND l.content <> ''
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
       nullif(fields[list_position(names, 'tag')], '') AS "tag",
       nullif(fields[list_position(names, 'version')], '') AS "version",
       try_cast(wholes[list_position(names, 'ddate')] AS INTEGER) AS "ddate",
       try_cast(wholes[list_position(names, 'qtrs')] AS INTEGER) AS "qtrs",
       nullif(fields[list_position(names, 'uom')], '') AS "uom",
       nullif(fields[list_position(names, 'segments')], '') AS "segments",
       nullif(fields[list_position(names, 'coreg')], '') AS "coreg",
       numbers[list_position(names, 'value')] AS "value",
       nullif(fields[list_position(names, 'footnote')], '') AS "footnote",
       source_file
FROM parsed
