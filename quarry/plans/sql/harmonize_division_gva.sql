-- Division workbooks: ten composites (sum of member sections) and the published total, 2020 = 100.
WITH rows AS (
  SELECT workbook_id, area, row_no,
    CAST(substr(text, 1, 4) AS INTEGER) * 4 + CAST(substr(text, 7, 1) AS INTEGER) - 1 AS period
  FROM sheet_cells
  WHERE sheet = 'Table_23' AND col_no = 1 AND row_no >= 8
    AND regexp_full_match(regexp_replace(text, '^\s+|\s+$', '', 'g'), '\d{4} Q[1-4]')
), headers AS (
  SELECT workbook_id, col_no, regexp_replace(max(text), '^\s+|\s+$', '', 'g') AS header
  FROM sheet_cells WHERE sheet = 'Table_23' AND row_no = 5 AND text IS NOT NULL GROUP BY ALL
), members AS (
  SELECT h.workbook_id, h.col_no, g.label AS grp
  FROM headers h JOIN code_lists g
    ON g.list_name = 'sic_group'
   AND g.code = CASE WHEN starts_with(h.header, 'Part of ') THEN substr(h.header, 9) ELSE h.header END
), sums AS (
  SELECT c.workbook_id, c.row_no, m.grp, sum(c.number) AS s
  FROM sheet_cells c JOIN members m USING (workbook_id, col_no)
  WHERE c.sheet = 'Table_23' AND c.row_no >= 8 AND c.number IS NOT NULL
  GROUP BY ALL
), composites AS (
  SELECT r.workbook_id, r.area, r.period, wg.grp AS col, coalesce(s.s, 0.0) AS x, TRUE AS composite
  FROM rows r
  JOIN (SELECT DISTINCT workbook_id, grp FROM members) wg USING (workbook_id)
  LEFT JOIN sums s ON s.workbook_id = r.workbook_id AND s.row_no = r.row_no AND s.grp = wg.grp
), totals AS (
  SELECT r.workbook_id, r.area, r.period, 'A to T (excluding imputed rental)' AS col, t.x, FALSE AS composite
  FROM rows r JOIN (
    SELECT c.workbook_id, c.row_no, max(c.number) AS x
    FROM sheet_cells c JOIN headers h USING (workbook_id, col_no)
    WHERE c.sheet = 'Table_23' AND c.row_no >= 8 AND h.header = 'A to T (excluding imputed rental)'
    GROUP BY ALL
  ) t USING (workbook_id, row_no)
), series AS (
  SELECT *, period / 4.0 AS quarter FROM composites UNION ALL SELECT *, period / 4.0 FROM totals
), stats AS (
  SELECT workbook_id, col,
    avg(x) FILTER (WHERE quarter >= 2020 AND quarter < 2021) AS m,
    avg(x) FILTER (WHERE quarter >= 2022 AND quarter < 2023) AS ref
  FROM series GROUP BY ALL
), valued AS (
  SELECT s.*, CASE WHEN st.m IS NULL OR st.m = 0 OR (s.composite AND (st.ref IS NULL OR st.ref = 0)) THEN NULL
    ELSE 100.0 * s.x / st.m END AS value
  FROM series s JOIN stats st USING (workbook_id, col)
)
SELECT v.quarter, v.area AS country, coalesce(l.label, v.col) AS industry, v.value, 'Gross Value Added' AS variable
FROM valued v LEFT JOIN (SELECT code, min(label) AS label FROM code_lists WHERE list_name = 'sic_label' GROUP BY code) l
  ON l.code = v.col
WHERE v.value IS NOT NULL
