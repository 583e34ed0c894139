-- Quarter-on-quarter growth inside the pre-COVID (2014 Q4 - 2019 Q1) and post-COVID (2021 Q2 - 2025 Q3) eras.
WITH src AS (
  SELECT * FROM (
    SELECT 'pre-COVID' AS era, * FROM quarterly_panel WHERE quarter BETWEEN 2014.75 AND 2019.0
    UNION ALL
    SELECT 'post-COVID' AS era, * FROM quarterly_panel WHERE quarter BETWEEN 2021.25 AND 2025.5
  ) WHERE TRUE
), eff AS (
  SELECT *, last_value(value IGNORE NULLS) OVER (PARTITION BY era, country, industry, variable ORDER BY quarter, value NULLS LAST
    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS e
  FROM src
), lagged AS (
  SELECT *, lag(e) OVER (PARTITION BY era, country, industry, variable ORDER BY quarter, value NULLS LAST) AS p FROM eff
)
SELECT era, quarter, country, industry, variable, growth
FROM (SELECT *, CASE WHEN p IS NULL OR p = 0 OR e IS NULL THEN NULL ELSE round_even(((e / p) - 1) * 100 * 100, 0) / 100 + 0.0 END AS growth FROM lagged)
WHERE value IS NOT NULL AND growth IS NOT NULL
