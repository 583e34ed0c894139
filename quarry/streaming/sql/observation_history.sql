-- Spells of equal values of every SDMX observation, in order of publication.
WITH vintages AS (
  SELECT DISTINCT structure_id, freq, unit, s_adj, na_item, nace_r2, geo, time_period, last_update,
    CASE WHEN isnan(obs_value) THEN NULL ELSE obs_value END AS obs_value, obs_flag
  FROM sdmx_coded_obs
), marked AS (
  SELECT *, row_number() OVER w AS n, lag(obs_value) OVER w AS old_value, lag(obs_flag) OVER w AS old_flag
  FROM vintages
  WINDOW w AS (PARTITION BY structure_id, freq, unit, s_adj, na_item, nace_r2, geo, time_period ORDER BY last_update)
), starts AS (
  SELECT * FROM marked WHERE n = 1 OR obs_value IS DISTINCT FROM old_value OR obs_flag IS DISTINCT FROM old_flag
)
SELECT structure_id, freq, unit, s_adj, na_item, nace_r2, geo, time_period, last_update AS valid_from,
  lead(last_update) OVER (PARTITION BY structure_id, freq, unit, s_adj, na_item, nace_r2, geo, time_period ORDER BY last_update) AS valid_to,
  obs_value, obs_flag
FROM starts
