-- Hourly productivity growth (qoq) against output per worker growth (yoy, Q4), tagged by side.
WITH sides AS (
  SELECT 'first' AS side, * FROM (WITH chosen AS (
    SELECT * FROM quarterly_panel
    WHERE country IN ('UK', 'Germany', 'France') AND variable = 'Output Per Hour' AND industry IN ('Total')
  ), stats AS (
    SELECT country, industry, variable, count(*) AS n, avg(value) AS m
    FROM chosen WHERE quarter >= 2020.0 AND quarter < 2021.0 GROUP BY ALL
  ), rebased AS (
    SELECT c.quarter, c.country, c.industry, c.variable,
      CASE WHEN s.n IS NULL OR s.m = 0 THEN c.value WHEN s.m IS NULL THEN NULL ELSE c.value * 100 / s.m END AS value
    FROM chosen c LEFT JOIN stats s USING (country, industry, variable)
    WHERE c.quarter >= 2009.75 AND c.quarter <= 2025.5
  ), eff AS (
    SELECT *, last_value(value IGNORE NULLS) OVER (PARTITION BY country, industry, variable ORDER BY quarter, value NULLS LAST
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS e
    FROM rebased
  ), lagged AS (
    SELECT *, lag(e) OVER (PARTITION BY country, industry, variable ORDER BY quarter, value NULLS LAST) AS p FROM eff
  ), grown AS (
    SELECT CAST(floor(quarter) AS INTEGER)::VARCHAR || ' Q' || (CAST(round(quarter * 4) AS INTEGER) % 4 + 1)::VARCHAR AS quarter_label, quarter, country, industry, variable, value, CASE WHEN p IS NULL OR p = 0 OR e IS NULL THEN NULL ELSE round_even(((e / p) - 1) * 100 * 100, 0) / 100 + 0.0 END AS growth FROM lagged
  )
  SELECT * FROM grown WHERE value IS NOT NULL AND quarter >= 2010.0 AND growth IS NOT NULL)
  UNION ALL
  SELECT 'second' AS side, * FROM (WITH chosen AS (
    SELECT * FROM quarterly_panel
    WHERE country IN ('Germany', 'Italy', 'Spain', 'US') AND variable = 'Output Per Worker' AND industry IN ('Total')
  ), stats AS (
    SELECT country, industry, variable, count(*) AS n, avg(value) AS m
    FROM chosen WHERE quarter >= 2020.0 AND quarter < 2021.0 GROUP BY ALL
  ), rebased AS (
    SELECT c.quarter, c.country, c.industry, c.variable,
      CASE WHEN s.n IS NULL OR s.m = 0 THEN c.value WHEN s.m IS NULL THEN NULL ELSE c.value * 100 / s.m END AS value
    FROM chosen c LEFT JOIN stats s USING (country, industry, variable)
    WHERE c.quarter >= 2009.0 AND c.quarter <= 2025.5 AND CAST(round(c.quarter * 4) AS INTEGER) % 4 = 3
  ), eff AS (
    SELECT *, last_value(value IGNORE NULLS) OVER (PARTITION BY country, industry, variable ORDER BY quarter, value NULLS LAST
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS e
    FROM rebased
  ), lagged AS (
    SELECT *, lag(e) OVER (PARTITION BY country, industry, variable ORDER BY quarter, value NULLS LAST) AS p FROM eff
  ), grown AS (
    SELECT CAST(floor(quarter) AS INTEGER)::VARCHAR || ' Q' || (CAST(round(quarter * 4) AS INTEGER) % 4 + 1)::VARCHAR AS quarter_label, quarter, country, industry, variable, value, CASE WHEN p IS NULL OR p = 0 OR e IS NULL THEN NULL ELSE round_even(((e / p) - 1) * 100 * 100, 0) / 100 + 0.0 END AS growth FROM lagged
  )
  SELECT * FROM grown WHERE value IS NOT NULL AND quarter >= 2010.0 AND growth IS NOT NULL)
), both_sides AS (
  SELECT country, count(DISTINCT side) AS k FROM sides GROUP BY country
)
SELECT side, quarter_label, quarter, country, industry, variable, value, growth, coalesce(k, 0) = 2 AS on_both
FROM sides LEFT JOIN both_sides USING (country)
