-- Balance sheet totals per filing, company, tag, date and label.
SELECT source_file, adsh, cik, name AS company_name, filed AS filing_date, fy AS fiscal_year, fp AS fiscal_period, tag,
       uom AS unit_of_measure, ddate AS report_date, qtrs, stmt AS statement_type, plabel, sum(value) AS total_value
FROM raw_num n JOIN raw_sub s USING (source_file, adsh) JOIN raw_pre p USING (source_file, adsh, tag)
WHERE stmt = 'BS'
GROUP BY ALL
