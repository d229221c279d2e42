-- Three-month trailing average per facility and drug over calendar months.
WITH m AS (
  SELECT facility_id, drug_id, period_year, period_month, CAST(sum(total) AS BIGINT) AS consumed,
         period_year * 12 + list_position(['Jan','Feb','Mar','Apr','May','Jun','Jul','Aug','Sep','Oct','Nov','Dec'], period_month) - 1 AS idx
  FROM ({{consumption_after}})
  WHERE facility_id IS NOT NULL AND drug_id IS NOT NULL
    AND list_position(['Jan','Feb','Mar','Apr','May','Jun','Jul','Aug','Sep','Oct','Nov','Dec'], period_month) IS NOT NULL
  GROUP BY facility_id, drug_id, period_year, period_month)
SELECT a.facility_id, a.drug_id, a.period_year, a.period_month, a.consumed,
       CAST(count(*) AS INTEGER) AS n_months, avg(b.consumed) AS avg_3m
FROM m a JOIN m b ON b.facility_id = a.facility_id AND b.drug_id = a.drug_id AND b.idx BETWEEN a.idx - 2 AND a.idx
GROUP BY a.facility_id, a.drug_id, a.period_year, a.period_month, a.consumed
