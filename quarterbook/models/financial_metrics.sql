-- Each balance sheet fact's share of its filing's total.
WITH facts AS (
    SELECT source_file, adsh, tag, coalesce(n.value, -1)::DECIMAL(38, 10) AS value, stmt, plabel
    FROM raw_num n JOIN raw_pre p USING (source_file, adsh, tag)
    WHERE stmt = 'BS'
),
totalled AS (SELECT *, sum(value) OVER (PARTITION BY source_file, adsh) AS total_value FROM facts)
SELECT *, value::DOUBLE / nullif(total_value, 0)::DOUBLE * 100 AS percentage_of_total FROM totalled
