-- Annual means of quarterly series for years with all four quarters valued.
WITH q AS (
  SELECT country, industry, variable, quarter, avg(value) AS v
  FROM quarterly_panel WHERE value IS NOT NULL GROUP BY ALL
)
SELECT CAST(floor(quarter) AS INTEGER) AS year, country, industry, variable, avg(v) AS value
FROM q GROUP BY 1, 2, 3, 4 HAVING count(*) = 4
