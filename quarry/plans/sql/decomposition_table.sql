-- Output per hour, GVA and hours changes per industry (sheet Figure 7, header row 7) as percentages.
WITH rows AS (
  SELECT workbook_id, area, row_no,
    max(text) FILTER (WHERE col_no = 1) AS industry,
    100.0 * max(number) FILTER (WHERE col_no = 2) AS oph_pct,
    100.0 * max(number) FILTER (WHERE col_no = 3) AS gva_pct,
    100.0 * max(number) FILTER (WHERE col_no = 4) AS hours_pct
  FROM sheet_cells WHERE sheet = 'Figure 7' AND row_no > 7 GROUP BY ALL
)
SELECT workbook_id, area, industry, oph_pct, gva_pct, hours_pct,
  CAST(row_number() OVER (PARTITION BY workbook_id ORDER BY oph_pct DESC NULLS LAST, row_no) AS INTEGER) AS position,
  CASE WHEN oph_pct IS NULL THEN NULL ELSE printf('%.1f', oph_pct) || '%' END AS label,
  coalesce(abs(oph_pct) >= 0.5 * max(abs(oph_pct)) OVER (PARTITION BY workbook_id), FALSE) AS dominant
FROM rows
