-- Consumption per county and month after the batch's load.
SELECT fc.county_id, c.name AS county_name, period_year, period_month,
       CAST(sum(total) AS BIGINT) AS total_sum, count(DISTINCT x.facility_id) AS n_facilities, count(*) AS n_rows
FROM ({{consumption_after}}) x
LEFT JOIN ({{facility_counties}}) fc USING (facility_id)
LEFT JOIN counties c ON c.id = fc.county_id
GROUP BY ALL
