-- Division sheet region: column A and columns C to W from row 8, with the row-5 header of each column.
WITH sheet AS (
  SELECT * FROM sheet_cells WHERE sheet = 'Table_23' AND (col_no = 1 OR col_no BETWEEN 3 AND 23)
), headers AS (
  SELECT workbook_id, col_no, max(text) AS header FROM sheet WHERE row_no = 5 GROUP BY ALL
)
SELECT s.workbook_id, s.file_name, s.area, s.row_no, s.col_no, h.header, s.text, s.number
FROM sheet s LEFT JOIN headers h USING (workbook_id, col_no)
WHERE s.row_no >= 8
