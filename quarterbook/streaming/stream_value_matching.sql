-- Final counts of values per filing header.
SELECT filing_quarter, adsh, cik, count(*) AS value_rows, count(*) FILTER (source_file > filing_quarter) AS late_rows,
       count(*) FILTER (source_file < filing_quarter) AS early_rows
FROM raw_num
JOIN (SELECT DISTINCT source_file AS filing_quarter, adsh, cik FROM raw_sub WHERE cik IS NOT NULL) USING (adsh)
GROUP BY ALL
