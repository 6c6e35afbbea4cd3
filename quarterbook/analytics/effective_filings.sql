-- The original and the standing filing per company, form and period.
SELECT cik, if(ends_with(form, '/A'), left(form, length(form) - 2), form) AS base_form, period,
       last(adsh ORDER BY filed, adsh) AS effective_adsh, first(adsh ORDER BY filed, adsh) AS original_adsh,
       min(filed) AS first_filed, max(filed) AS last_filed, count(DISTINCT adsh) AS filing_count,
       bool_or(ends_with(form, '/A')) AS amended
FROM raw_sub
WHERE adsh IS NOT NULL AND cik IS NOT NULL AND form IS NOT NULL AND period IS NOT NULL AND
      filed IS NOT NULL
GROUP BY ALL
