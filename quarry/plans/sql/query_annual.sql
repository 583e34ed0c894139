-- Annual panel, 2015 = 100, years 2000-2024, six areas.
WITH chosen AS (
  SELECT * FROM annual_panel WHERE country IN ('UK', 'US', 'Germany', 'France', 'Euro Area', 'Japan')
), stats AS (
  SELECT country, variable, count(*) AS n, avg(value) AS m FROM chosen WHERE year = 2015 GROUP BY ALL
)
SELECT c.year, c.country,
  CASE WHEN s.n IS NULL OR s.m = 0 THEN c.value WHEN s.m IS NULL THEN NULL ELSE c.value * 100 / s.m END AS value,
  c.variable
FROM chosen c LEFT JOIN stats s USING (country, variable)
WHERE c.year BETWEEN 2000 AND 2024
