-- Consumption rows a batch appends: consumption sheet records (kept rows x
-- kept drug columns), converted and checked, facility and drug resolved
-- ignoring case (new facilities of the batch included), rejects removed, the
-- first record per key kept, keys already in consumption_facts dropped.
WITH raw AS (SELECT DISTINCT * FROM report_cells),
ext AS (SELECT file, modified, sheet, max(max_row) AS max_row, max(max_col) AS max_col
        FROM raw WHERE kind = 'sheet' GROUP BY ALL),
cells AS (
  SELECT r.file, r.modified, r.sheet, r."row", r.col, r.kind, r.text, e.max_row, e.max_col
  FROM raw r JOIN ext e USING (file, modified, sheet)
  WHERE r.kind IN ('number', 'string', 'bool', 'date', 'error')
  UNION ALL
  SELECT file, modified, sheet, "row", col, kind, text, max_row, max_col
  FROM raw WHERE kind IN ('sheet', 'file', 'unreadable')),
per AS (
  SELECT file, modified, string_split(regexp_extract(file, '[^/]*$'), '-') AS pieces
  FROM (SELECT DISTINCT file, modified FROM cells)),
per2 AS (
  SELECT file, modified, len(pieces) AS np,
         string_split(replace(pieces[2], '.xlsx', ''), '_') AS parts
  FROM per),
period AS (
  SELECT file, modified,
         CASE WHEN np >= 2 AND len(parts) >= 2 AND regexp_matches(parts[2], '^[+-]?[0-9]+$')
              THEN TRY_CAST(parts[2] AS INTEGER) END AS period_year,
         trim(parts[1], E' \t\n\x0b\x0c\r') AS m
  FROM per2),
good AS (
  SELECT file, modified, period_year, upper(m[1:1]) || lower(m[2:]) AS period_month
  FROM period WHERE period_year IS NOT NULL),
sheet_cells AS (
  SELECT * FROM cells
  WHERE sheet = 'Facility Cons by ARV Medicine' AND kind IN ('number', 'string', 'bool', 'date', 'error')),
rowkeys AS (
  SELECT file, modified, "row",
         max(CASE WHEN col = 1 THEN text END) AS marker,
         max(CASE WHEN col = 1 THEN kind END) AS mkind,
         max(CASE WHEN col = 3 THEN text END) AS code_raw
  FROM sheet_cells
  WHERE "row" BETWEEN 9 AND max_row - 1 AND col IN (1, 3)
  GROUP BY ALL),
kept_rows AS (
  SELECT * FROM rowkeys
  WHERE marker IS NOT NULL
    AND NOT coalesce((mkind = 'number' AND TRY_CAST(marker AS DOUBLE) = 0)
                     OR (mkind = 'bool' AND upper(marker) = 'FALSE')
                     OR (mkind = 'string' AND marker = ''), false)),
hdr AS (
  SELECT file, modified, col,
         max(CASE WHEN "row" = 7 THEN trim(replace(replace(text, '''', ''), '  ', ' '), E' \t\n\x0b\x0c\r') END) AS drug,
         max(CASE WHEN "row" = 8 THEN trim(replace(replace(text, '''', ''), '  ', ' '), E' \t\n\x0b\x0c\r') END) AS pack
  FROM sheet_cells
  WHERE "row" IN (7, 8) AND col BETWEEN 4 AND max_col - 1
  GROUP BY ALL),
kept_cols AS (
  SELECT * FROM hdr
  WHERE drug IS NOT NULL AND pack IS NOT NULL AND drug NOT IN ('', 'None') AND pack NOT IN ('', 'None')),
vals AS (
  SELECT file, modified, "row", col, min(text) AS text FROM sheet_cells GROUP BY ALL),
recs AS (
  SELECT r.file, r.modified, r."row", h.col,
         trim(replace(r.code_raw, '''', ''), E' \t\n\x0b\x0c\r') AS code,
         h.drug, h.pack, v.text AS vtext, g.period_year, g.period_month
  FROM kept_rows r
  JOIN kept_cols h USING (file, modified)
  JOIN good g USING (file, modified)
  LEFT JOIN vals v ON v.file = r.file AND v.modified = r.modified AND v."row" = r."row" AND v.col = h.col),
typed AS (
  SELECT *,
         CASE WHEN regexp_matches(trim(vtext, E' \t\n\x0b\x0c\r'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$')
              THEN round(CAST(trim(vtext, E' \t\n\x0b\x0c\r') AS DOUBLE)) END AS num
  FROM recs),
checked AS (
  SELECT *,
         CASE WHEN length(code) > 20 OR length(drug) > 255 OR length(pack) > 20 OR length(period_month) > 3
                   THEN 'too_long'
              WHEN num IS NULL OR num < -2147483648 OR num > 2147483647 THEN 'bad_value' END AS reason
  FROM typed),
new_fac AS ({{load_facilities}}),
all_fac AS (SELECT id, mflcode FROM facilities UNION ALL SELECT id, mflcode FROM new_fac),
fk AS (SELECT upper(mflcode) AS k, count(*) AS n, min(id) AS id FROM all_fac WHERE mflcode IS NOT NULL GROUP BY 1),
dl AS (
  SELECT d.id,
         CASE WHEN g.abbreviation = '' THEN concat_ws(' ', g.name, concat_ws(' ', d.strength, f.name))
              ELSE concat_ws(') ', concat_ws(' (', g.name, g.abbreviation), concat_ws(' ', d.strength, f.name)) END AS name,
         d.packsize AS pack_size
  FROM drugs d JOIN generics g ON g.id = d.generic_id JOIN formulations f ON f.id = d.formulation_id),
dk AS (SELECT upper(name) AS kn, upper(pack_size) AS kp, count(*) AS n, min(id) AS id
       FROM dl WHERE name IS NOT NULL AND pack_size IS NOT NULL GROUP BY 1, 2),
resolved AS (
  SELECT c.*, CASE WHEN fk.n = 1 THEN fk.id END AS facility_id, coalesce(fk.n, 0) AS fn,
         CASE WHEN dk.n = 1 THEN dk.id END AS drug_id, coalesce(dk.n, 0) AS dn
  FROM checked c
  LEFT JOIN fk ON fk.k = upper(c.code)
  LEFT JOIN dk ON dk.kn = upper(c.drug) AND dk.kp = upper(c.pack)),
ok AS (SELECT * FROM resolved WHERE reason IS NULL AND fn <= 1 AND dn <= 1),
firsts AS (
  SELECT * FROM ok
  WHERE period_year IS NOT NULL AND period_month IS NOT NULL AND facility_id IS NOT NULL AND drug_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY period_year, period_month, facility_id, drug_id
                             ORDER BY file, modified, "row", col) = 1),
nulls AS (
  SELECT * FROM ok
  WHERE period_year IS NULL OR period_month IS NULL OR facility_id IS NULL OR drug_id IS NULL)
SELECT CAST(num AS INTEGER) AS total, period_year, period_month,
       CAST(facility_id AS BIGINT) AS facility_id, CAST(drug_id AS BIGINT) AS drug_id
FROM firsts f
WHERE NOT EXISTS (
  SELECT 1 FROM consumption_facts e
  WHERE e.period_year = f.period_year AND upper(e.period_month) = upper(f.period_month)
    AND e.facility_id = f.facility_id AND e.drug_id = f.drug_id)
UNION ALL
SELECT CAST(num AS INTEGER), period_year, period_month, CAST(facility_id AS BIGINT), CAST(drug_id AS BIGINT)
FROM nulls
