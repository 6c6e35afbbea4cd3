-- The figures in which each amendment differs from the filing that it replaces.
WITH figures AS (
    SELECT adsh, tag, ddate, qtrs, uom, max(value) AS value
    FROM raw_num
    WHERE segments IS NULL AND coreg IS NULL AND adsh IS NOT NULL AND tag IS NOT NULL AND ddate IS NOT NULL
      AND qtrs IS NOT NULL AND uom IS NOT NULL AND value IS NOT NULL
    GROUP BY ALL
), filings AS (
    SELECT cik, if(form LIKE '%/A', form[:-3], form) AS base_form, period, adsh, min(filed) AS filed,
           bool_or(form LIKE '%/A') AS amends
    FROM raw_sub
    WHERE adsh IS NOT NULL AND cik IS NOT NULL AND form IS NOT NULL AND period IS NOT NULL AND filed IS NOT NULL
    GROUP BY ALL
), pairs AS (
    SELECT cik, base_form, period,
           lag(adsh) OVER (PARTITION BY cik, base_form, period ORDER BY filed, adsh) AS replaced_adsh,
           adsh AS amendment_adsh
    FROM filings
    WHERE NOT amends OR adsh IN (SELECT adsh FROM figures)
    QUALIFY amends AND replaced_adsh IS NOT NULL
), replaced AS (
    SELECT pairs.*, tag, ddate, qtrs, uom, value AS replaced_value FROM pairs JOIN figures ON adsh = replaced_adsh
), amendments AS (
    SELECT pairs.*, tag, ddate, qtrs, uom, value AS amended_value FROM pairs JOIN figures ON adsh = amendment_adsh
)
SELECT *, CASE WHEN replaced_value IS NULL THEN 'added' WHEN amended_value IS NULL THEN 'removed' ELSE 'changed' END
              AS change_type,
       amended_value - replaced_value AS difference
FROM replaced NATURAL FULL JOIN amendments
WHERE replaced_value IS DISTINCT FROM amended_value
