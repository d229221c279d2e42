-- The patient table after the batch's load, months title-cased.
SELECT total, period_year, upper(period_month[1:1]) || lower(period_month[2:]) AS period_month, facility_id, regimen_id
FROM (SELECT total, period_year, period_month, facility_id, regimen_id FROM patient_facts
      UNION ALL SELECT total, period_year, period_month, facility_id, regimen_id FROM ({{load_patients}}))
