-- Labels, dates and texts of a wrong length.
SELECT 'raw_pre' AS table_name, 'plabel' AS column_name, source_file, adsh AS row_ref,
       length(plabel::VARCHAR)::INTEGER AS text_length
FROM raw_pre WHERE text_length NOT BETWEEN 1 AND 512
UNION ALL
SELECT 'raw_num' AS table_name, 'ddate' AS column_name, source_file, adsh AS row_ref,
       length(ddate::VARCHAR)::INTEGER AS text_length
FROM raw_num WHERE text_length NOT BETWEEN 8 AND 8
UNION ALL
SELECT 'raw_num' AS table_name, 'footnote' AS column_name, source_file, adsh AS row_ref,
       length(footnote::VARCHAR)::INTEGER AS text_length
FROM raw_num WHERE text_length NOT BETWEEN 0 AND 512
UNION ALL
SELECT 'raw_tag' AS table_name, 'tlabel' AS column_name, source_file, tag AS row_ref,
       length(tlabel::VARCHAR)::INTEGER AS text_length
FROM raw_tag WHERE text_length NOT BETWEEN 0 AND 512
UNION ALL
SELECT 'raw_sub' AS table_name, 'name' AS column_name, source_file, adsh AS row_ref,
       length(name::VARCHAR)::INTEGER AS text_length
FROM raw_sub WHERE text_length NOT BETWEEN 0 AND 150
