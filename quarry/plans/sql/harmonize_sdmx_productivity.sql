-- Productivity (index 2020 = 100, seasonally adjusted) from 1997 Q1 as total-industry panel rows.
WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY structure_id, freq, unit, s_adj, na_item, nace_r2, geo, time_period ORDER BY last_update DESC
    ) AS rn
    FROM sdmx_coded_obs
    WHERE structure_id = 'NAMQ_10_LP_ULC' AND unit = 'I20' AND s_adj = 'SCA'
  ) WHERE rn = 1
), geo AS (SELECT code, min(label) AS label FROM code_lists WHERE list_name = 'geo' GROUP BY code),
item AS (SELECT code, min(label) AS label FROM code_lists WHERE list_name = 'na_item' GROUP BY code)
SELECT CAST(substr(l.time_period, 1, 4) AS INTEGER) + (CAST(substr(l.time_period, 7, 1) AS INTEGER) - 1) / 4.0 AS quarter,
  coalesce(g.label, l.geo) AS country,
  'Total' AS industry,
  l.obs_value AS value,
  coalesce(i.label, l.na_item) AS variable
FROM latest l
LEFT JOIN geo g ON g.code = l.geo
LEFT JOIN item i ON i.code = l.na_item
WHERE l.time_period >= '1997-Q1'
