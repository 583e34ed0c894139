-- Every quarterly series indexed to 2007 Q1 = 100.
WITH anchor AS (
  SELECT country, industry, variable, avg(value) AS a FROM quarterly_panel WHERE quarter = 2007.0 GROUP BY ALL
)
SELECT p.quarter, p.country, p.industry, p.variable,
  CASE WHEN a.a IS NULL OR a.a = 0 THEN NULL ELSE p.value * 100 / a.a END AS value
FROM quarterly_panel p LEFT JOIN anchor a USING (country, industry, variable)
