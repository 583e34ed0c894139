-- Contribution of each industry to the yearly growth of gross value added.
WITH latest AS (
  SELECT geo, nace_r2, unit, CAST(left(time_period, 4) AS INT) * 4 + CAST(right(time_period, 1) AS INT) - 1 AS p, obs_value
  FROM sdmx_coded_obs
  WHERE structure_id = 'NAMQ_10_A10' AND freq = 'Q' AND na_item = 'B1G' AND s_adj = 'SCA' AND unit IN ('CLV_I20', 'CP_MEUR')
  QUALIFY row_number() OVER (PARTITION BY geo, nace_r2, unit, time_period ORDER BY last_update DESC) = 1
), volume AS (SELECT * FROM latest WHERE unit = 'CLV_I20' AND NOT isnan(obs_value)
), price AS (SELECT * FROM latest WHERE unit = 'CP_MEUR' AND NOT isnan(obs_value)
), growth AS (
  SELECT a.geo, a.nace_r2, a.p, (a.obs_value / b.obs_value - 1) * 100 AS growth
  FROM volume a JOIN volume b ON b.geo = a.geo AND b.nace_r2 = a.nace_r2 AND b.p = a.p - 4 AND b.obs_value <> 0
)
SELECT g.geo, g.nace_r2, g.p / 4.0::DOUBLE AS quarter, g.growth, i.obs_value / t.obs_value AS share,
  i.obs_value / t.obs_value * g.growth AS contribution, total.growth AS total_growth
FROM growth g
JOIN price i ON i.geo = g.geo AND i.nace_r2 = g.nace_r2 AND i.p = g.p - 4
JOIN price t ON t.geo = g.geo AND t.nace_r2 = 'TOTAL' AND t.p = g.p - 4 AND t.obs_value <> 0
LEFT JOIN growth total ON total.geo = g.geo AND total.nace_r2 = 'TOTAL' AND total.p = g.p
WHERE g.nace_r2 <> 'TOTAL'
