-- Panel rows plus NULL cells for every series and observed quarter without a row.
WITH quarters AS (SELECT DISTINCT quarter FROM quarterly_panel),
series AS (SELECT DISTINCT country, industry, variable FROM quarterly_panel),
present AS (SELECT DISTINCT quarter, country, industry, variable FROM quarterly_panel)
SELECT quarter, country, industry, variable, value FROM quarterly_panel
UNION ALL
SELECT q.quarter, s.country, s.industry, s.variable, CAST(NULL AS DOUBLE)
FROM series s CROSS JOIN quarters q
WHERE NOT EXISTS (
  SELECT 1 FROM present p
  WHERE p.quarter = q.quarter AND p.country = s.country AND p.industry = s.industry AND p.variable = s.variable
)
