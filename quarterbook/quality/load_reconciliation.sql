-- What becomes of the lines of each landed file.
SELECT source_file, delivery_id, file_name,
       count(*) AS line_count,
       bool_or(line_no = 1) AS has_header,
       count(*) FILTER (line_no <> 1 AND content = '') AS empty_lines,
       max(line_no) - count(*) AS lost_lines,
       if(has_header, 0, line_count - empty_lines) AS skipped_lines,
       if(has_header, line_count - empty_lines - 1, 0) AS loaded_rows
FROM tsv_lines
WHERE file_name IN ('num.txt', 'pre.txt', 'sub.txt', 'tag.txt')
GROUP BY source_file, delivery_id, file_name
