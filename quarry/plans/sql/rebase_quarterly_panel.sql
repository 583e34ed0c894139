-- Every quarterly series rebased to 2020 = 100 with the three guards.
WITH stats AS (
  SELECT country, industry, variable, count(*) AS n, avg(value) AS m FROM quarterly_panel WHERE quarter >= 2020.0 AND quarter < 2021.0 GROUP BY ALL
)
SELECT p.quarter, p.country, p.industry, p.variable,
  CASE WHEN s.n IS NULL OR s.m = 0 THEN p.value WHEN s.m IS NULL THEN NULL ELSE p.value * 100 / s.m END AS value
FROM quarterly_panel p LEFT JOIN stats s USING (country, industry, variable)
