-- Balance sheet values with the rank of their date, newest first.
SELECT source_file, adsh, cik, tag, uom, ddate, qtrs, plabel, value,
       dense_rank() OVER (PARTITION BY source_file, adsh, cik, name, filed, fy, fp, tag, uom, qtrs, plabel, ddate
                          ORDER BY ddate DESC)::INTEGER AS rn,
       dense_rank() OVER (PARTITION BY source_file, adsh, cik, name, filed, fy, fp, tag, uom, qtrs, plabel
                          ORDER BY ddate DESC NULLS LAST)::INTEGER AS recency_rank
FROM raw_num n JOIN raw_sub s USING (source_file, adsh) JOIN raw_pre p USING (source_file, adsh, tag)
WHERE stmt = 'BS'
