-- Opening view: output per hour, total industry, 2020 = 100, six countries, all quarters.
WITH chosen AS (
  SELECT * FROM quarterly_panel
  WHERE country IN ('UK', 'US', 'Germany', 'France', 'Italy', 'Spain') AND variable = 'Output Per Hour' AND industry IN ('Total')
), stats AS (
  SELECT country, industry, variable, count(*) AS n, avg(value) AS m
  FROM chosen WHERE quarter >= 2020.0 AND quarter < 2021.0 GROUP BY ALL
), rebased AS (
  SELECT c.quarter, c.country, c.industry, c.variable,
    CASE WHEN s.n IS NULL OR s.m = 0 THEN c.value WHEN s.m IS NULL THEN NULL ELSE c.value * 100 / s.m END AS value
  FROM chosen c LEFT JOIN stats s USING (country, industry, variable)
  WHERE TRUE
)
SELECT CAST(floor(quarter) AS INTEGER)::VARCHAR || ' Q' || (CAST(round(quarter * 4) AS INTEGER) % 4 + 1)::VARCHAR AS quarter_label, quarter, country, industry, variable, value, CAST(NULL AS DOUBLE) AS growth
FROM rebased WHERE value IS NOT NULL
