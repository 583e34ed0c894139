-- Average quarterly growth of every series in each recession and expansion of its country.
WITH RECURSIVE vals AS (
  SELECT country, industry, variable, CAST(round(quarter * 4) AS INTEGER) AS p, avg(value) AS v
  FROM quarterly_panel WHERE value IS NOT NULL GROUP BY ALL
), gva AS (
  SELECT country, p, v FROM vals WHERE variable = 'Gross Value Added' AND industry = 'Total'
), falls AS (
  SELECT a.country, a.p FROM gva a JOIN gva b ON a.country = b.country AND b.p = a.p - 1 WHERE a.v < b.v
), recessions AS (
  -- From a fall without one before it to the next fall without one after it.
  SELECT f.country, f.p - 1 AS s, min(l.p) AS e
  FROM falls f JOIN falls l ON l.country = f.country AND l.p >= f.p
  WHERE NOT EXISTS (SELECT 1 FROM falls x WHERE x.country = f.country AND x.p = f.p - 1)
    AND NOT EXISTS (SELECT 1 FROM falls x WHERE x.country = l.country AND x.p = l.p + 1)
  GROUP BY f.country, f.p HAVING min(l.p) > f.p
), bounds AS (
  SELECT country, min(p) AS p, 'end' AS kind FROM gva GROUP BY country
  UNION ALL SELECT country, e, 'end' FROM recessions
), expansions AS (
  SELECT b.country, b.p AS s,
    coalesce((SELECT min(r.s) FROM recessions r WHERE r.country = b.country AND r.s >= b.p), (SELECT max(g.p) FROM gva g WHERE g.country = b.country)) AS e
  FROM bounds b
), phases AS (
  SELECT country, s, e, 'recession' AS phase FROM recessions
  UNION ALL SELECT DISTINCT country, s, e, 'expansion' FROM expansions WHERE s < e
)
SELECT h.country, h.s / 4.0::DOUBLE AS start_quarter, h.e / 4.0::DOUBLE AS end_quarter, h.phase, a.industry, a.variable,
  (pow(z.v / a.v, 1.0::DOUBLE / (h.e - h.s)) - 1) * 100 AS growth
FROM phases h
JOIN vals a ON a.country = h.country AND a.p = h.s AND a.v > 0
JOIN vals z ON z.country = a.country AND z.industry = a.industry AND z.variable = a.variable AND z.p = h.e AND z.v > 0
