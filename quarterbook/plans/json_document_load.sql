-- Records per file of each complete delivery, and the filings of its first and last value.
WITH records AS (
    SELECT l.source_file, l.delivery_id, l.file_name, l.line_no,
           string_split(h.content, chr(9)) AS names, string_split(l.content, chr(9)) AS fields
    FROM tsv_lines l JOIN tsv_lines h ON h.delivery_id = l.delivery_id AND h.file_name = l.file_name AND h.line_no = 1
    WHERE l.file_name IN ('num.txt', 'pre.txt', 'sub.txt', 'tag.txt') AND l.line_no > 1 AND l.content <> ''
),
complete AS (
    SELECT source_file, delivery_id FROM tsv_lines
    WHERE line_no = 1 AND file_name IN ('num.txt', 'pre.txt', 'sub.txt', 'tag.txt')
    GROUP BY ALL HAVING count(*) = 4
),
filings AS (SELECT *, nullif(fields[list_position(names, 'adsh')], '') AS adsh FROM records)
SELECT source_file, delivery_id,
       count(*) FILTER (file_name = 'num.txt') AS num_records, count(*) FILTER (file_name = 'pre.txt') AS pre_records,
       count(*) FILTER (file_name = 'sub.txt') AS sub_records, count(*) FILTER (file_name = 'tag.txt') AS tag_records,
       first(adsh ORDER BY line_no) FILTER (file_name = 'num.txt') AS first_adsh,
       last(adsh ORDER BY line_no) FILTER (file_name = 'num.txt') AS last_adsh
FROM complete LEFT JOIN filings USING (source_file, delivery_id)
GROUP BY ALL
