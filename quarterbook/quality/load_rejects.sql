-- Ragged lines, and fields that cannot take their column's numeric type.
WITH records AS (
    SELECT l.source_file, l.delivery_id, l.file_name, l.line_no,
           string_split(h.content, chr(9)) AS names, string_split(l.content, chr(9)) AS fields
    FROM tsv_lines l JOIN tsv_lines h ON h.delivery_id = l.delivery_id AND h.file_name = l.file_name AND h.line_no = 1
    WHERE l.file_name IN ('num.txt', 'pre.txt', 'sub.txt', 'tag.txt') AND l.line_no > 1 AND l.content <> ''
),
numeric_columns(file_name, column_name, kind) AS (
    VALUES ('num.txt', 'ddate', 'int'), ('num.txt', 'qtrs', 'int'), ('num.txt', 'value', 'decimal'),
           ('pre.txt', 'report', 'int'), ('pre.txt', 'line', 'int'), ('pre.txt', 'inpth', 'int'),
           ('pre.txt', 'negating', 'int'), ('sub.txt', 'cik', 'bigint'), ('sub.txt', 'sic', 'int'),
           ('sub.txt', 'ein', 'bigint'), ('sub.txt', 'changed', 'int'), ('sub.txt', 'wksi', 'int'),
           ('sub.txt', 'fye', 'int'), ('sub.txt', 'period', 'int'), ('sub.txt', 'fy', 'int'),
           ('sub.txt', 'filed', 'int'), ('sub.txt', 'prevrpt', 'int'), ('sub.txt', 'detail', 'int'),
           ('sub.txt', 'nciks', 'bigint'), ('tag.txt', 'custom', 'int'), ('tag.txt', 'abstract', 'int')
),
numbers AS (
    SELECT *, fields[list_position(names, column_name)] AS raw_text,
           CASE WHEN regexp_full_match(raw_text, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
                THEN try_cast(raw_text AS DECIMAL(38, 10)) END AS number
    FROM records JOIN numeric_columns USING (file_name)
)
SELECT delivery_id, file_name, line_no, if(len(fields) < len(names), 'too_few_fields', 'too_many_fields') AS reason,
       NULL::VARCHAR AS column_name, NULL::VARCHAR AS raw_text
FROM records WHERE len(fields) <> len(names)
UNION ALL
SELECT delivery_id, file_name, line_no, 'bad_number', column_name, raw_text
FROM numbers
WHERE raw_text <> '' AND (number IS NULL OR (kind <> 'decimal' AND number % 1 <> 0)
      OR (kind = 'int' AND try_cast(number AS INTEGER) IS NULL)
      OR (kind = 'bigint' AND try_cast(number AS BIGINT) IS NULL))
