-- The later quarters in which a filing has values, compared row by row with its first.
WITH contents AS (
    SELECT source_file, adsh, (tag, version, ddate, qtrs, uom, segments, coreg, value, footnote) AS content,
           count(*) AS copies
    FROM raw_num
    WHERE adsh IS NOT NULL
    GROUP BY ALL
), publications AS (
    SELECT source_file, adsh, sum(copies)::BIGINT AS value_rows FROM contents GROUP BY ALL
), firsts AS (
    SELECT adsh, min(source_file) AS first_quarter, arg_min(value_rows, source_file) AS first_rows
    FROM publications GROUP BY adsh
), repeats AS (
    SELECT later.source_file, later.adsh, earlier.source_file AS first_quarter,
           sum(least(later.copies, earlier.copies))::BIGINT AS repeated
    FROM contents later JOIN contents earlier
      ON later.adsh = earlier.adsh AND later.content IS NOT DISTINCT FROM earlier.content
    GROUP BY ALL
)
SELECT source_file, adsh, value_rows, first_quarter, first_rows, coalesce(repeated, 0) AS repeated_rows,
       value_rows - repeated_rows AS new_rows, first_rows - repeated_rows AS dropped_rows,
       new_rows = 0 AND dropped_rows = 0 AS is_copy
FROM publications JOIN firsts USING (adsh) LEFT JOIN repeats USING (source_file, adsh, first_quarter)
WHERE source_file <> first_quarter
