-- Stock on hand over consumption per facility, drug and month.
WITH s AS (SELECT facility_id, drug_id, period_year, upper(period_month[1:1]) || lower(period_month[2:]) AS period_month,
                  CAST(sum(total) AS BIGINT) AS soh
           FROM ({{load_stock}}) WHERE facility_id IS NOT NULL AND drug_id IS NOT NULL GROUP BY ALL),
c AS (SELECT facility_id, drug_id, period_year, period_month, CAST(sum(total) AS BIGINT) AS consumed
      FROM ({{consumption_after}}) WHERE facility_id IS NOT NULL AND drug_id IS NOT NULL GROUP BY ALL)
SELECT facility_id, drug_id, period_year, period_month, soh, consumed,
       CASE WHEN consumed <> 0 THEN soh / consumed END AS months_of_stock
FROM s JOIN c USING (facility_id, drug_id, period_year, period_month)
