-- Each company's most recently reported figures.
SELECT cik, tag, ddate, qtrs, uom, segments, coreg, value, filed, adsh, source_file
FROM raw_num n JOIN raw_sub s USING (source_file, adsh)
WHERE cik IS NOT NULL AND filed IS NOT NULL AND tag IS NOT NULL AND ddate IS NOT NULL AND qtrs IS NOT NULL
      AND uom IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY cik, tag, ddate, qtrs, uom, segments, coreg
                           ORDER BY filed DESC, adsh DESC, source_file DESC, value DESC NULLS LAST) = 1
