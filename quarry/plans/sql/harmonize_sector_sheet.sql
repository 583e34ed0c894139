-- Sector workbooks: business-sector GVA, output per worker and per hour (index rows), 2020 = 100.
WITH headers AS (
  SELECT workbook_id, col_no, max(text) AS header FROM sheet_cells
  WHERE sheet = 'Quarterly' AND row_no = 3 AND text IS NOT NULL GROUP BY ALL
), qcols AS (
  SELECT workbook_id, col_no,
    CAST(substr(t, 1, 4) AS INTEGER) * 4 + CAST(substr(t, 7, 1) AS INTEGER) - 1 AS period
  FROM (SELECT *, regexp_replace(header, '^\s+|\s+$', '', 'g') AS t FROM headers)
  WHERE regexp_full_match(t, '\d{4} Q[1-4]')
), meta AS (
  SELECT c.workbook_id, c.area, c.row_no,
    max(c.text) FILTER (WHERE h.header = 'Sector') AS sector,
    max(c.text) FILTER (WHERE h.header = 'Measure') AS measure,
    max(c.text) FILTER (WHERE h.header = 'Units') AS units
  FROM sheet_cells c JOIN headers h USING (workbook_id, col_no)
  WHERE c.sheet = 'Quarterly' AND c.row_no > 3
  GROUP BY ALL
), rows AS (
  SELECT m.workbook_id, m.area, m.row_no, u.label AS variable
  FROM meta m JOIN (SELECT code, min(label) AS label FROM code_lists WHERE list_name = 'us_measure' GROUP BY code) u
    ON u.code = m.measure
  WHERE m.sector = 'Business sector' AND m.units = 'Index (2017=100)'
), means AS (
  SELECT r.workbook_id, r.area, q.period, r.variable, avg(c.number) AS x
  FROM sheet_cells c
  JOIN qcols q USING (workbook_id, col_no)
  JOIN rows r USING (workbook_id, row_no)
  WHERE c.sheet = 'Quarterly' AND c.row_no > 3
  GROUP BY ALL
), kept AS (
  SELECT workbook_id, period FROM means GROUP BY ALL HAVING count(x) > 0
), grid AS (
  SELECT k.workbook_id, p.area, k.period, p.variable
  FROM kept k JOIN (SELECT DISTINCT workbook_id, area, variable FROM rows) p USING (workbook_id)
), series AS (
  SELECT g.*, g.period / 4.0 AS quarter, m.x
  FROM grid g LEFT JOIN means m USING (workbook_id, period, variable)
), stats AS (
  SELECT workbook_id, variable, avg(x) FILTER (WHERE quarter >= 2020 AND quarter < 2021) AS m FROM series GROUP BY ALL
)
SELECT s.quarter, s.area AS country, 'Total' AS industry,
  CASE WHEN st.m IS NULL OR st.m = 0 THEN NULL ELSE 100.0 * s.x / st.m END AS value, s.variable
FROM series s JOIN stats st USING (workbook_id, variable)
