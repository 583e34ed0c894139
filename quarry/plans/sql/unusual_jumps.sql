-- Quarters whose growth stands out from the series' own past and from other countries.
WITH vals AS (
  SELECT country, industry, variable, CAST(round(quarter * 4) AS INT) AS p, avg(value) AS v
  FROM quarterly_panel WHERE value IS NOT NULL AND NOT isnan(value) GROUP BY ALL
), growth AS (
  SELECT a.*, (a.v / b.v - 1) * 100 AS growth
  FROM vals a JOIN vals b ON a.country = b.country AND a.industry = b.industry AND a.variable = b.variable AND b.p = a.p - 1 AND b.v <> 0
), excess AS (
  SELECT *, growth - median(growth) OVER (PARTITION BY p, industry, variable) AS excess FROM growth
), spread AS (
  SELECT *, median(abs(excess)) OVER (PARTITION BY country, industry, variable) AS spread FROM excess
), jumps AS (SELECT * FROM spread WHERE spread > 0 AND abs(excess) > 6 * spread)
SELECT j.country, j.industry, j.variable, j.p / 4.0::DOUBLE AS quarter, j.v AS value, j.growth, j.excess, j.spread,
  EXISTS (SELECT 1 FROM jumps n WHERE n.country = j.country AND n.industry = j.industry AND n.variable = j.variable AND n.p = j.p + 1 AND n.excess * j.excess < 0) AS reverts
FROM jumps j
