-- Latest published vintage of every coded SDMX observation.
SELECT structure_id, freq, unit, s_adj, na_item, nace_r2, geo, time_period, obs_value, obs_flag, last_update
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY structure_id, freq, unit, s_adj, na_item, nace_r2, geo, time_period ORDER BY last_update DESC
  ) AS rn
  FROM sdmx_coded_obs
) WHERE rn = 1
