-- Final counts of values per quarter and outcome.
SELECT source_file,
       CASE WHEN adsh IS NULL OR tag IS NULL OR ddate IS NULL OR uom IS NULL THEN 'missing_field'
            WHEN length(ddate::VARCHAR) <> 8 THEN 'bad_date'
            WHEN qtrs < 0 THEN 'negative_qtrs'
            WHEN filed_here IS NULL THEN 'orphan'
            ELSE 'clean' END AS outcome,
       count(*) AS row_count
FROM raw_num LEFT JOIN (SELECT DISTINCT source_file, adsh, true AS filed_here FROM raw_sub) USING (source_file, adsh)
GROUP BY ALL
