-- First and latest published value of every coded SDMX observation and the revision between them.
SELECT structure_id, freq, unit, s_adj, na_item, nace_r2, geo, time_period,
  arg_min_null(obs_value, last_update) AS first_value,
  arg_max_null(obs_value, last_update) AS latest_value,
  count(DISTINCT last_update) AS vintages,
  min(last_update) AS first_update,
  max(last_update) AS latest_update,
  arg_max_null(obs_value, last_update) - arg_min_null(obs_value, last_update) AS revision
FROM sdmx_coded_obs
GROUP BY ALL
