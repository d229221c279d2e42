-- Facilities (with those the batch registers) placed in an existing county.
SELECT f.id AS facility_id, s.county_id
FROM (SELECT id, subcounty_id FROM facilities UNION ALL SELECT id, subcounty_id FROM ({{load_facilities}})) f
JOIN subcounties s ON s.id = f.subcounty_id
JOIN counties c ON c.id = s.county_id
