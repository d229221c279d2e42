-- Yearly consumption per drug and the change from the year before.
WITH y AS (SELECT drug_id, period_year, CAST(sum(total) AS BIGINT) AS consumed,
                  count(DISTINCT facility_id) AS n_facilities
           FROM ({{consumption_after}}) WHERE drug_id IS NOT NULL GROUP BY ALL)
SELECT a.drug_id, a.period_year, a.consumed, a.n_facilities, p.consumed AS previous,
       CASE WHEN p.consumed <> 0 THEN (a.consumed - p.consumed) / p.consumed END AS growth
FROM y a LEFT JOIN y p ON p.drug_id = a.drug_id AND p.period_year = a.period_year - 1
