-- Change in patients per facility and regimen from the previous calendar month.
WITH m AS (
  SELECT facility_id, regimen_id, period_year, period_month, CAST(sum(total) AS BIGINT) AS patients,
         period_year * 12 + list_position(['Jan','Feb','Mar','Apr','May','Jun','Jul','Aug','Sep','Oct','Nov','Dec'], period_month) - 1 AS idx
  FROM ({{patients_after}})
  WHERE facility_id IS NOT NULL AND regimen_id IS NOT NULL
    AND list_position(['Jan','Feb','Mar','Apr','May','Jun','Jul','Aug','Sep','Oct','Nov','Dec'], period_month) IS NOT NULL
  GROUP BY facility_id, regimen_id, period_year, period_month)
SELECT a.facility_id, a.regimen_id, a.period_year, a.period_month, a.patients, b.patients AS previous,
       a.patients - b.patients AS change
FROM m a LEFT JOIN m b ON b.facility_id = a.facility_id AND b.regimen_id = a.regimen_id AND b.idx = a.idx - 1
