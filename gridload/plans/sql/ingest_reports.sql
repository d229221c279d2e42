-- Rows one batch run appends, per target and period: the five loads'
-- results (facilities without a period, national summed on issues).
SELECT 'facility' AS target, CAST(NULL AS INTEGER) AS period_year, CAST(NULL AS VARCHAR) AS period_month,
       count(*) AS n_rows, CAST(NULL AS BIGINT) AS total_sum
FROM ({{load_facilities}}) HAVING count(*) > 0
UNION ALL
SELECT 'patient', period_year, period_month, count(*), CAST(sum(total) AS BIGINT)
FROM ({{load_patients}}) GROUP BY ALL
UNION ALL
SELECT 'consumption', period_year, period_month, count(*), CAST(sum(total) AS BIGINT)
FROM ({{load_consumption}}) GROUP BY ALL
UNION ALL
SELECT 'stock', period_year, period_month, count(*), CAST(sum(total) AS BIGINT)
FROM ({{load_stock}}) GROUP BY ALL
UNION ALL
SELECT 'national', period_year, period_month, count(*), CAST(sum(issue_total) AS BIGINT)
FROM ({{load_national_stock}}) GROUP BY ALL
