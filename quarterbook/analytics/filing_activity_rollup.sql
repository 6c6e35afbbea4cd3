-- Filings, companies and delay, with subtotals.
WITH filings AS (
    SELECT DISTINCT source_file, form, afs, adsh, cik, period, filed,
           date_diff('day', CASE WHEN period BETWEEN 10000000 AND 99999999 THEN try_strptime(period::VARCHAR, '%Y%m%d') END,
                     CASE WHEN filed BETWEEN 10000000 AND 99999999 THEN try_strptime(filed::VARCHAR, '%Y%m%d') END) AS delay
    FROM raw_sub WHERE adsh IS NOT NULL
)
SELECT (3 - grouping(source_file) - grouping(form) - grouping(afs))::INTEGER AS level, source_file, form, afs,
       count(DISTINCT adsh) AS filing_count, count(DISTINCT cik) AS company_count,
       avg(delay) AS mean_delay_days, max(delay)::INTEGER AS max_delay_days
FROM filings
GROUP BY ROLLUP (source_file, form, afs)
