-- Section letters A-Q matched to division-sheet header columns: 'Part of X' first, else any header holding X.
WITH headers AS (
  SELECT workbook_id, col_no, max(text) AS header FROM sheet_cells
  WHERE sheet = 'Table_23' AND row_no = 5 AND text IS NOT NULL GROUP BY ALL
), letters AS (
  SELECT unnest(['A','B','C','D','E','F','G','H','I','J','K','L','M','N','O','P','Q']) AS letter
), pairs AS (
  SELECT h.workbook_id, l.letter, h.col_no, h.header, contains(h.header, 'Part of ' || l.letter) AS part
  FROM headers h CROSS JOIN letters l
), flagged AS (
  SELECT *, bool_or(part) OVER (PARTITION BY workbook_id, letter) AS any_part FROM pairs
)
SELECT workbook_id, letter, col_no, header FROM flagged
WHERE CASE WHEN any_part THEN part ELSE contains(header, letter) END
