-- Figures whose last report differs from the first.
WITH reports AS (
    SELECT cik, tag, ddate, qtrs, uom, adsh, max(value) AS value, min(filed) AS filed
    FROM raw_num n JOIN raw_sub s USING (source_file, adsh)
    WHERE segments IS NULL AND coreg IS NULL
      AND cik IS NOT NULL AND filed IS NOT NULL AND tag IS NOT NULL AND ddate IS NOT NULL AND qtrs IS NOT NULL
      AND uom IS NOT NULL AND value IS NOT NULL
    GROUP BY ALL
),
ends AS (
    SELECT cik, tag, ddate, qtrs, uom,
           first(adsh ORDER BY filed, adsh) AS first_adsh, first(value ORDER BY filed, adsh) AS first_value,
           last(adsh ORDER BY filed, adsh) AS last_adsh, last(value ORDER BY filed, adsh) AS last_value,
           count(*) AS report_count
    FROM reports GROUP BY ALL
)
SELECT *, last_value - first_value AS difference FROM ends WHERE first_value <> last_value
