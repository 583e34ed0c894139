-- League of 2024 Q4 year-on-year growth of output per hour, total industry.
WITH src AS (
  SELECT * FROM quarterly_panel WHERE variable = 'Output Per Hour' AND industry = 'Total' AND quarter <= 2024.75 AND CAST(round(quarter * 4) AS INTEGER) % 4 = 3
), eff AS (
  SELECT *, last_value(value IGNORE NULLS) OVER (PARTITION BY country, industry, variable ORDER BY quarter, value NULLS LAST
    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS e
  FROM src
), lagged AS (
  SELECT *, lag(e) OVER (PARTITION BY country, industry, variable ORDER BY quarter, value NULLS LAST) AS p FROM eff
)
SELECT country, value, growth,
  CAST(row_number() OVER (ORDER BY growth DESC, country COLLATE C, value NULLS LAST) AS INTEGER) AS position
FROM (SELECT *, CASE WHEN p IS NULL OR p = 0 OR e IS NULL THEN NULL ELSE round_even(((e / p) - 1) * 100 * 100, 0) / 100 + 0.0 END AS growth FROM lagged)
WHERE quarter = 2024.75 AND growth IS NOT NULL
