-- The values of annual reports as they come back from CSV, where empty text is null.
SELECT nullif(adsh, '') AS adsh, nullif(name, '') AS company_name, nullif(tag, '') AS tag, ddate, value,
       nullif(footnote, '') AS footnote
FROM raw_num n JOIN raw_sub s USING (source_file, adsh)
WHERE form = '10-K'
