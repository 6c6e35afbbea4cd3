-- Per filing, the values that disagree with the taxonomy.
WITH definitions AS (
    SELECT source_file, tag, version, list(abstract) AS abstracts, list(iord) AS kinds FROM raw_tag GROUP BY ALL
)
SELECT source_file, adsh, count(*) AS value_rows, count(*) FILTER (kinds IS NULL) AS undefined_rows,
       count(*) FILTER (list_contains(abstracts, 1)) AS abstract_rows,
       count(*) FILTER ((qtrs > 0 AND list_contains(kinds, 'I')) OR (qtrs = 0 AND list_contains(kinds, 'D')))
           AS wrong_period_rows
FROM raw_num LEFT JOIN definitions USING (source_file, tag, version)
WHERE adsh IS NOT NULL
GROUP BY ALL
