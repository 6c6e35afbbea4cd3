-- Statement lines with their current and comparative figures.
WITH candidates AS (
    SELECT * FROM raw_num
    WHERE segments IS NULL AND coreg IS NULL
      AND ddate IS NOT NULL AND qtrs IS NOT NULL AND uom IS NOT NULL AND value IS NOT NULL
),
newest AS (
    SELECT * FROM candidates
    QUALIFY row_number() OVER (PARTITION BY source_file, adsh, tag, version
                               ORDER BY ddate DESC, qtrs DESC, uom DESC, value DESC) = 1
),
earlier AS (
    SELECT c.* FROM candidates c JOIN newest n USING (source_file, adsh, tag, version, qtrs, uom)
    WHERE c.ddate < n.ddate
    QUALIFY row_number() OVER (PARTITION BY source_file, adsh, tag, version ORDER BY c.ddate DESC, c.value DESC) = 1
)
SELECT source_file, adsh, stmt, report, line, plabel, n.ddate, n.qtrs, n.uom,
       CASE WHEN negating = 1 THEN -n.value ELSE n.value END AS current_value, e.ddate AS prior_ddate,
       CASE WHEN negating = 1 THEN -e.value ELSE e.value END AS prior_value
FROM raw_pre
LEFT JOIN newest n USING (source_file, adsh, tag, version)
LEFT JOIN earlier e USING (source_file, adsh, tag, version)
WHERE stmt IN ('BS', 'IS', 'CF')
