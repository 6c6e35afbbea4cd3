-- The results of the eight tests on the fact tables.
WITH facts AS (SELECT adsh, tag, coalesce(n.value, -1) AS value, stmt FROM raw_num n JOIN raw_pre p USING (source_file, adsh, tag)),
tests(model, stmt, column_name, rule) AS (
    VALUES ('fact_balance_sheet', 'BS', 'adsh', 'not_null'), ('fact_balance_sheet', 'BS', 'value', 'not_null'),
           ('fact_balance_sheet', 'BS', 'tag', 'not_null'), ('fact_balance_sheet', 'BS', 'adsh', 'unique'),
           ('fact_income_statement', 'IS', 'adsh', 'not_null'), ('fact_income_statement', 'IS', 'value', 'not_null'),
           ('fact_cashflow', 'CF', 'adsh', 'not_null'), ('fact_cashflow', 'CF', 'value', 'not_null')
),
filings AS (
    SELECT stmt, count(*) AS n, count(*) - count(adsh) AS no_adsh, count(*) - count(value) AS no_value,
           count(*) - count(tag) AS no_tag
    FROM facts GROUP BY stmt, adsh
),
results AS (
    SELECT model, column_name, rule, coalesce(sum(n), 0)::BIGINT AS model_rows,
           coalesce(sum(CASE WHEN rule = 'unique' THEN (n > 1)::BIGINT WHEN column_name = 'adsh' THEN no_adsh
                             WHEN column_name = 'value' THEN no_value ELSE no_tag END), 0)::BIGINT AS failures
    FROM tests LEFT JOIN filings USING (stmt) GROUP BY model, column_name, rule
)
SELECT *, failures = 0 AS passed FROM results
