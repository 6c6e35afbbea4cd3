-- Each balance sheet fact with its share of the filing's total and the filing's names, as CSV gives them back.
WITH metrics AS (
    SELECT source_file, adsh, tag, coalesce(value, -1) AS value, stmt, plabel,
           sum(coalesce(value, -1)) OVER (PARTITION BY source_file, adsh) AS total_value
    FROM raw_num JOIN raw_pre USING (source_file, adsh, tag)
    WHERE stmt = 'BS'
), names AS (
    SELECT source_file, adsh, list_sort(list_distinct(list(name))) AS company_names FROM raw_sub GROUP BY ALL
)
SELECT source_file, nullif(adsh, '') AS adsh, nullif(tag, '') AS tag, value, stmt, nullif(plabel, '') AS plabel,
       total_value, value::DOUBLE / nullif(total_value, 0)::DOUBLE * 100 AS percentage_of_total,
       source_file AS filing_source_file, nullif(adsh, '') AS filing_adsh, company_names
FROM metrics JOIN names USING (source_file, adsh)
