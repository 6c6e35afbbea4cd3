-- Records, chunks of 200 and statement lines per landed file.
WITH records AS (
    SELECT l.source_file, l.delivery_id, l.file_name, l.line_no,
           string_split(h.content, chr(9)) AS names, string_split(l.content, chr(9)) AS fields
    FROM tsv_lines l JOIN tsv_lines h ON h.delivery_id = l.delivery_id AND h.file_name = l.file_name AND h.line_no = 1
    WHERE l.file_name IN ('num.txt', 'pre.txt', 'sub.txt', 'tag.txt') AND l.line_no > 1 AND l.content <> ''
)
SELECT source_file, delivery_id, file_name, count(*) AS record_count, (count(*) + 199) // 200 AS chunk_count,
       count(*) FILTER (fields[list_position(names, 'stmt')] = 'BS') AS bs_records,
       count(*) FILTER (fields[list_position(names, 'stmt')] = 'CF') AS cf_records,
       count(*) FILTER (fields[list_position(names, 'stmt')] = 'IS') AS is_records
FROM records
GROUP BY ALL
