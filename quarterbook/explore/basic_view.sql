-- The facts of the three statements with the company's name.
SELECT name AS company_name, tag, coalesce(n.value, -1)::DECIMAL(38, 10) AS value, stmt, plabel
FROM raw_num n JOIN raw_sub s USING (source_file, adsh) JOIN raw_pre p USING (source_file, adsh, tag)
WHERE stmt IN ('BS', 'IS', 'CF')
