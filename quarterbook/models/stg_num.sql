-- Reported values with their defaults.
SELECT adsh, tag, version, ddate, qtrs, uom, segments, coreg, coalesce(value, -1)::DECIMAL(38, 10) AS value,
       coalesce(footnote, 'nan') AS footnote, source_file
FROM raw_num
