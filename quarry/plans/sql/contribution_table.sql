-- Industry contributions per workbook (sheet Figure 6, header row 12), whole-economy row removed.
WITH rows AS (
  SELECT workbook_id, area, row_no,
    max(text) FILTER (WHERE col_no = 1) AS industry,
    max(number) FILTER (WHERE col_no = 2) AS contribution,
    max(number) FILTER (WHERE col_no = 3) AS size
  FROM sheet_cells WHERE sheet = 'Figure 6' AND row_no > 12 GROUP BY ALL
), complete AS (
  SELECT * FROM rows WHERE industry IS NOT NULL AND contribution IS NOT NULL AND size IS NOT NULL
), kept AS (
  SELECT * FROM complete c
  WHERE row_no > (SELECT min(row_no) FROM complete d WHERE d.workbook_id = c.workbook_id)
)
SELECT workbook_id, area, industry, contribution, size,
  CAST(row_number() OVER (PARTITION BY workbook_id ORDER BY contribution, row_no) AS INTEGER) AS position,
  CASE WHEN contribution < 0 THEN 'Negative' ELSE 'Positive' END AS sign,
  size / max(size) OVER (PARTITION BY workbook_id) * 0.9 AS relative_size,
  printf('%.1f', 100.0 * contribution) || '%' AS label
FROM kept
