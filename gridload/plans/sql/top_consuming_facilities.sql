-- The five facilities consuming most of each drug per month.
SELECT drug_id, period_year, period_month, CAST(rnk AS INTEGER) AS rank, facility_id, consumed
FROM (SELECT drug_id, period_year, period_month, facility_id, CAST(sum(total) AS BIGINT) AS consumed,
             row_number() OVER (PARTITION BY drug_id, period_year, period_month
                                ORDER BY sum(total) DESC, facility_id) AS rnk
      FROM ({{consumption_after}}) WHERE facility_id IS NOT NULL AND drug_id IS NOT NULL
      GROUP BY drug_id, period_year, period_month, facility_id)
WHERE rnk <= 5
