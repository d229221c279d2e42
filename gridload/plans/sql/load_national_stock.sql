-- National stock rows a batch appends: Stock Status records (kept rows x
-- month blocks), the year from the file name and the month from the block
-- header, four measures converted, drug resolved on label and pack size
-- ignoring case, rejects removed, first record per key kept.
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
  WHERE sheet = 'Stock Status' AND kind IN ('number', 'string', 'bool', 'date', 'error')),
rowkeys AS (
  SELECT file, modified, "row", max(max_col) AS max_col,
         max(CASE WHEN col = 1 THEN text END) AS marker,
         max(CASE WHEN col = 1 THEN kind END) AS mkind,
         max(CASE WHEN col = 2 THEN text END) AS drug_raw,
         max(CASE WHEN col = 3 THEN text END) AS pack_raw
  FROM sheet_cells
  WHERE "row" BETWEEN 5 AND max_row - 1 AND col IN (1, 2, 3)
  GROUP BY file, modified, "row"),
kept_rows AS (
  SELECT * FROM rowkeys
  WHERE marker IS NOT NULL
    AND NOT coalesce((mkind = 'number' AND TRY_CAST(marker AS DOUBLE) = 0)
                     OR (mkind = 'bool' AND upper(marker) = 'FALSE')
                     OR (mkind = 'string' AND marker = ''), false)),
anchors AS (
  SELECT file, modified, col, trim(text, E' \t\n\x0b\x0c\r') AS raw
  FROM sheet_cells
  WHERE "row" = 3 AND col BETWEEN 4 AND max_col),
months AS (
  SELECT file, modified, col,
         upper(raw[1:1]) || lower(raw[2:]) AS month
  FROM anchors
  WHERE upper(raw[1:1]) || lower(raw[2:]) <> 'None'),
vals AS (
  SELECT file, modified, "row", col, min(text) AS text FROM sheet_cells GROUP BY ALL),
recs AS (
  SELECT r.file, r.modified, r."row", m.col, m.month AS period_month, g.period_year,
         nullif(trim(replace(replace(r.drug_raw, '''', ''), '  ', ' '), E' \t\n\x0b\x0c\r'), NULL) AS drug,
         trim(replace(replace(r.pack_raw, '''', ''), '  ', ' '), E' \t\n\x0b\x0c\r') AS pack,
         m.col + 3 > r.max_col AS short,
         v0.text AS t0, v1.text AS t1, v2.text AS t2, v3.text AS t3
  FROM kept_rows r
  JOIN months m USING (file, modified)
  JOIN good g USING (file, modified)
  LEFT JOIN vals v0 ON v0.file = r.file AND v0.modified = r.modified AND v0."row" = r."row" AND v0.col = m.col
  LEFT JOIN vals v1 ON v1.file = r.file AND v1.modified = r.modified AND v1."row" = r."row" AND v1.col = m.col + 1
  LEFT JOIN vals v2 ON v2.file = r.file AND v2.modified = r.modified AND v2."row" = r."row" AND v2.col = m.col + 2
  LEFT JOIN vals v3 ON v3.file = r.file AND v3.modified = r.modified AND v3."row" = r."row" AND v3.col = m.col + 3),
typed AS (
  SELECT *,
         CASE WHEN regexp_matches(trim(t0, E' \t\n\x0b\x0c\r'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN round(CAST(trim(t0, E' \t\n\x0b\x0c\r') AS DOUBLE)) END AS n0,
         CASE WHEN regexp_matches(trim(t1, E' \t\n\x0b\x0c\r'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN round(CAST(trim(t1, E' \t\n\x0b\x0c\r') AS DOUBLE)) END AS n1,
         CASE WHEN regexp_matches(trim(t2, E' \t\n\x0b\x0c\r'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN round(CAST(trim(t2, E' \t\n\x0b\x0c\r') AS DOUBLE)) END AS n2,
         CASE WHEN regexp_matches(trim(t3, E' \t\n\x0b\x0c\r'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN round(CAST(trim(t3, E' \t\n\x0b\x0c\r') AS DOUBLE)) END AS n3
  FROM recs),
checked AS (
  SELECT *,
         CASE WHEN short THEN 'short_block'
              WHEN length(drug) > 255 OR length(pack) > 20 OR length(period_month) > 3 THEN 'too_long'
              WHEN n0 IS NULL OR n0 NOT BETWEEN -2147483648 AND 2147483647
                OR n1 IS NULL OR n1 NOT BETWEEN -2147483648 AND 2147483647
                OR n2 IS NULL OR n2 NOT BETWEEN -2147483648 AND 2147483647
                OR n3 IS NULL OR n3 NOT BETWEEN -2147483648 AND 2147483647 THEN 'bad_value' END AS reason
  FROM typed),
dl AS (
  SELECT d.id,
         CASE WHEN g.abbreviation = '' THEN concat_ws(' ', g.name, concat_ws(' ', d.strength, f.name))
              ELSE concat_ws(') ', concat_ws(' (', g.name, g.abbreviation), concat_ws(' ', d.strength, f.name)) END AS name,
         d.packsize AS pack_size
  FROM drugs d JOIN generics g ON g.id = d.generic_id JOIN formulations f ON f.id = d.formulation_id),
dk AS (SELECT upper(name) AS kn, upper(pack_size) AS kp, count(*) AS n, min(id) AS id
       FROM dl WHERE name IS NOT NULL AND pack_size IS NOT NULL GROUP BY 1, 2),
resolved AS (
  SELECT c.*, CASE WHEN dk.n = 1 THEN dk.id END AS drug_id, coalesce(dk.n, 0) AS dn
  FROM checked c LEFT JOIN dk ON dk.kn = upper(c.drug) AND dk.kp = upper(c.pack)),
ok AS (SELECT * FROM resolved WHERE reason IS NULL AND dn <= 1),
firsts AS (
  SELECT * FROM ok
  WHERE period_year IS NOT NULL AND period_month IS NOT NULL AND drug_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY period_year, period_month, drug_id ORDER BY file, modified, "row", col) = 1),
nulls AS (SELECT * FROM ok WHERE period_year IS NULL OR period_month IS NULL OR drug_id IS NULL)
SELECT CAST(n0 AS INTEGER) AS issue_total, CAST(n1 AS INTEGER) AS soh_total, CAST(n2 AS INTEGER) AS supplier_total,
       CAST(n3 AS INTEGER) AS received_total, period_year, period_month, CAST(drug_id AS BIGINT) AS drug_id
FROM firsts
UNION ALL
SELECT CAST(n0 AS INTEGER), CAST(n1 AS INTEGER), CAST(n2 AS INTEGER), CAST(n3 AS INTEGER), period_year,
       period_month, CAST(drug_id AS BIGINT)
FROM nulls
