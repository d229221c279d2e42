-- Facility consumption against national issues per drug and month.
WITH f AS (SELECT drug_id, period_year, period_month, CAST(sum(total) AS BIGINT) AS facility_consumed
           FROM ({{consumption_after}}) WHERE drug_id IS NOT NULL GROUP BY ALL),
n AS (SELECT drug_id, period_year, upper(period_month[1:1]) || lower(period_month[2:]) AS period_month,
             CAST(sum(issue_total) AS BIGINT) AS national_issued
      FROM ({{load_national_stock}}) WHERE drug_id IS NOT NULL GROUP BY ALL)
SELECT coalesce(f.drug_id, n.drug_id) AS drug_id, coalesce(f.period_year, n.period_year) AS period_year,
       coalesce(f.period_month, n.period_month) AS period_month, facility_consumed, national_issued,
       national_issued - facility_consumed AS difference
FROM f FULL JOIN n ON f.drug_id = n.drug_id AND f.period_year = n.period_year AND f.period_month = n.period_month
