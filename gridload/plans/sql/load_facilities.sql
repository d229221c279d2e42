-- Facilities a batch registers: Ordering Points rows (2 .. last-1) of uploads
-- whose name gives a period, cleaned; first good row per unknown code wins;
-- ids continue above the current maximum in winning-row order.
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
  SELECT file, modified,
         string_split(regexp_extract(file, '[^/]*$'), '-') AS pieces
  FROM (SELECT DISTINCT file, modified FROM cells)),
per2 AS (
  SELECT file, modified,
         string_split(replace(pieces[2], '.xlsx', ''), '_') AS parts,
         len(pieces) AS np
  FROM per),
period AS (
  SELECT file, modified,
         CASE WHEN np >= 2 AND len(parts) >= 2 AND regexp_matches(parts[2], '^[+-]?[0-9]+$')
              THEN TRY_CAST(parts[2] AS INTEGER) END AS period_year
  FROM per2),
lst AS (
  SELECT file, modified, "row",
         max(CASE WHEN col = 1 THEN text END) AS a,
         max(CASE WHEN col = 2 THEN text END) AS b,
         max(CASE WHEN col = 3 THEN text END) AS c
  FROM cells
  WHERE sheet = 'Ordering Points' AND kind IN ('number', 'string', 'bool', 'date', 'error')
    AND "row" BETWEEN 2 AND max_row - 1 AND col IN (1, 2, 3)
  GROUP BY ALL),
lr AS (
  SELECT lst.file, lst.modified, lst."row",
         trim(lower(replace(a, '''', '')), E' \t\n\x0b\x0c\r') AS name,
         trim(upper(replace(b, '''', '')), E' \t\n\x0b\x0c\r') AS code,
         trim(lower(replace(c, '''', '')), E' \t\n\x0b\x0c\r') AS county
  FROM lst JOIN period USING (file, modified)
  WHERE period.period_year IS NOT NULL),
chk AS (
  SELECT *, CASE WHEN code IS NULL OR code = '' THEN 'missing_key'
                 WHEN length(code) > 20 OR length(name) > 150 OR length(county) > 30 THEN 'too_long'
            END AS reason
  FROM lr WHERE name IS NOT NULL AND name <> ''),
fk AS (SELECT upper(mflcode) AS k, count(*) AS n FROM facilities WHERE mflcode IS NOT NULL GROUP BY 1),
ck AS (SELECT lower(name) AS k, count(*) AS n, min(id) AS id FROM counties WHERE name IS NOT NULL GROUP BY 1),
cand AS (
  SELECT chk.*, coalesce(ck.n, 0) AS cn, CASE WHEN ck.n = 1 THEN ck.id END AS county_id
  FROM chk LEFT JOIN fk ON fk.k = chk.code LEFT JOIN ck ON ck.k = chk.county
  WHERE chk.reason IS NULL AND fk.n IS NULL),
win AS (
  SELECT * FROM cand WHERE cn <= 1
  QUALIFY row_number() OVER (PARTITION BY code ORDER BY file, modified, "row") = 1),
sub AS (SELECT county_id, min(id) AS sid FROM subcounties WHERE county_id IS NOT NULL GROUP BY 1)
SELECT CAST((SELECT coalesce(max(id), 0) FROM facilities)
            + row_number() OVER (ORDER BY file, modified, "row") AS BIGINT) AS id,
       name, code AS mflcode, CAST(sub.sid AS BIGINT) AS subcounty_id
FROM win LEFT JOIN sub USING (county_id)
