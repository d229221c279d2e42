-- The consumption table after the batch's load, months title-cased.
SELECT total, period_year, upper(period_month[1:1]) || lower(period_month[2:]) AS period_month, facility_id, drug_id
FROM (SELECT total, period_year, period_month, facility_id, drug_id FROM consumption_facts
      UNION ALL SELECT total, period_year, period_month, facility_id, drug_id FROM ({{load_consumption}}))
