-- Long and short industry label of every code of the GVA feed; longer names are shortened first.
WITH RECURSIVE codes AS (
  SELECT DISTINCT nace_r2 FROM sdmx_coded_obs WHERE structure_id = 'NAMQ_10_A10' AND nace_r2 IS NOT NULL
), labelled AS (
  SELECT nace_r2, coalesce((SELECT min(label) FROM code_lists WHERE list_name = 'nace' AND code = nace_r2), nace_r2) AS label FROM codes
), short AS (
  SELECT code, min(label) AS label, row_number() OVER (ORDER BY length(code) DESC, code) AS n FROM code_lists WHERE list_name = 'industry_short' GROUP BY code
), steps AS (
  SELECT nace_r2, label, label AS short_label, 0 AS n FROM labelled
  UNION ALL
  SELECT t.nace_r2, t.label, replace(t.short_label, s.code, s.label), s.n FROM steps t JOIN short s ON s.n = t.n + 1
)
SELECT nace_r2, label, arg_max(short_label, n) AS short_label FROM steps GROUP BY ALL
