-- GVA by industry (chain-linked index, seasonally adjusted) from 1997 Q1 as panel rows.
WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY structure_id, freq, unit, s_adj, na_item, nace_r2, geo, time_period ORDER BY last_update DESC
    ) AS rn
    FROM sdmx_coded_obs
    WHERE structure_id = 'NAMQ_10_A10' AND unit = 'CLV_I20' AND s_adj = 'SCA'
  ) WHERE rn = 1
), geo AS (SELECT code, min(label) AS label FROM code_lists WHERE list_name = 'geo' GROUP BY code),
nace AS (SELECT code, min(label) AS label FROM code_lists WHERE list_name = 'nace' GROUP BY code),
short AS (SELECT code, min(label) AS label FROM code_lists WHERE list_name = 'industry_short' GROUP BY code)
SELECT CAST(substr(l.time_period, 1, 4) AS INTEGER) + (CAST(substr(l.time_period, 7, 1) AS INTEGER) - 1) / 4.0 AS quarter,
  coalesce(g.label, l.geo) AS country,
  CASE WHEN n.label IS NULL THEN l.nace_r2 ELSE coalesce(s.label, n.label) END AS industry,
  l.obs_value AS value,
  'Gross Value Added' AS variable
FROM latest l
LEFT JOIN geo g ON g.code = l.geo
LEFT JOIN nace n ON n.code = l.nace_r2
LEFT JOIN short s ON s.code = n.label
WHERE l.time_period >= '1997-Q1'
