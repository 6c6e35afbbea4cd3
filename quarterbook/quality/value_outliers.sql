-- Values a hundred times off their series' median.
WITH observations AS (
    SELECT DISTINCT cik, tag, uom, qtrs, adsh, ddate, value
    FROM raw_num n JOIN raw_sub s USING (source_file, adsh)
    WHERE segments IS NULL AND coreg IS NULL AND value <> 0
      AND cik IS NOT NULL AND tag IS NOT NULL AND uom IS NOT NULL AND qtrs IS NOT NULL AND ddate IS NOT NULL
),
series AS (
    SELECT cik, tag, uom, qtrs, list(abs(value) ORDER BY abs(value))[(count(*) + 1) // 2] AS typical_value
    FROM observations GROUP BY cik, tag, uom, qtrs HAVING count(*) >= 5
)
SELECT * FROM observations JOIN series USING (cik, tag, uom, qtrs)
WHERE abs(value) >= 100 * typical_value OR abs(value) * 100 <= typical_value
