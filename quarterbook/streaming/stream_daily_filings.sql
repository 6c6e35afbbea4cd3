-- Final counts of distinct filings per day and form.
SELECT left(accepted, 10)::DATE AS accepted_day, form, count(DISTINCT adsh) AS filing_count
FROM raw_sub
WHERE adsh IS NOT NULL AND try_cast(left(accepted, 10) AS DATE) IS NOT NULL
  AND regexp_full_match(accepted, '[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]+)?')
GROUP BY ALL
