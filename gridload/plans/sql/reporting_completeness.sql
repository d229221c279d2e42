-- Share of each county's facilities reporting consumption per period.
WITH fc AS ({{facility_counties}}),
cons AS ({{consumption_after}}),
periods AS (SELECT DISTINCT period_year, period_month FROM cons),
per_county AS (SELECT county_id, count(DISTINCT facility_id) AS n_facilities FROM fc GROUP BY 1),
rep AS (SELECT fc.county_id, period_year, period_month, count(DISTINCT cons.facility_id) AS n_reporting
        FROM cons JOIN fc USING (facility_id) GROUP BY ALL)
SELECT p.county_id, q.period_year, q.period_month, p.n_facilities, coalesce(r.n_reporting, 0) AS n_reporting,
       coalesce(r.n_reporting, 0) / p.n_facilities AS rate
FROM per_county p CROSS JOIN periods q
LEFT JOIN rep r ON r.county_id = p.county_id AND r.period_year = q.period_year AND r.period_month = q.period_month
