-- The gaps between a company's consecutive reporting months.
WITH dated AS (
    SELECT cik, form, period // 100 AS month
    FROM raw_sub
    WHERE cik IS NOT NULL AND period BETWEEN 10000000 AND 99999999
      AND try_strptime(period::VARCHAR, '%Y%m%d') IS NOT NULL
), months AS (
    SELECT cik, month, bool_or(form IN ('10-Q', '10-Q/A')) AS quarterly FROM dated GROUP BY cik, month
), steps AS (
    SELECT cik, month AS last_month, lead(month) OVER company AS resumed_month,
           if(quarterly OR lag(quarterly) OVER company
                           AND (lead(quarterly) OVER company OR lead(quarterly, 2) OVER company), 3, 12) AS cadence_months
    FROM months
    WINDOW company AS (PARTITION BY cik ORDER BY month)
)
SELECT cik, last_month, resumed_month, cadence_months,
       ((resumed_month // 100 - last_month // 100) * 12 + resumed_month % 100 - last_month % 100) // cadence_months - 1
           AS missing_reports
FROM steps
WHERE missing_reports > 0
