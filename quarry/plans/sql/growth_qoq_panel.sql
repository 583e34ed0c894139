-- Quarter-on-quarter growth of every row, previous row, NULLs forward-filled.
WITH src AS (
  SELECT * FROM quarterly_panel WHERE TRUE
), eff AS (
  SELECT *, last_value(value IGNORE NULLS) OVER (PARTITION BY country, industry, variable ORDER BY quarter, value NULLS LAST
    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS e
  FROM src
), lagged AS (
  SELECT *, lag(e) OVER (PARTITION BY country, industry, variable ORDER BY quarter, value NULLS LAST) AS p FROM eff
)
SELECT quarter, country, industry, variable, value, CASE WHEN p IS NULL OR p = 0 OR e IS NULL THEN NULL ELSE round_even(((e / p) - 1) * 100 * 100, 0) / 100 + 0.0 END AS growth FROM lagged
