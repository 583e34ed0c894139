-- First published quarterly growth of each index series against its latest growth.
WITH obs AS (
  SELECT DISTINCT structure_id, unit, na_item, nace_r2, geo, last_update AS t, CASE WHEN isnan(obs_value) THEN NULL ELSE obs_value END AS v,
    CAST(left(time_period, 4) AS INT) * 4 + CAST(right(time_period, 1) AS INT) - 1 AS p
  FROM sdmx_coded_obs WHERE freq = 'Q' AND s_adj = 'SCA' AND unit IN ('CLV_I20', 'I20')
), quarters AS (
  SELECT structure_id, unit, na_item, nace_r2, geo, p, arg_min(struct_pack(v := v), t).v AS first_value, arg_max(struct_pack(v := v), t).v AS last_value, min(t) AS appeared, count(DISTINCT t) AS n
  FROM obs GROUP BY ALL
), known AS (
  -- The quarter before, as it was known when the quarter appeared.
  SELECT q.structure_id, q.unit, q.na_item, q.nace_r2, q.geo, q.p, arg_max(struct_pack(v := o.v), o.t).v AS before
  FROM quarters q JOIN obs o ON o.structure_id = q.structure_id AND o.unit = q.unit AND o.na_item = q.na_item
    AND o.nace_r2 IS NOT DISTINCT FROM q.nace_r2 AND o.geo = q.geo AND o.p = q.p - 1 AND o.t <= q.appeared
  GROUP BY ALL
), rates AS (
  SELECT q.structure_id, q.unit, q.na_item, q.nace_r2, q.geo,
    (q.first_value / nullif(k.before, 0) - 1) * 100 AS first, (q.last_value / nullif(b.last_value, 0) - 1) * 100 AS latest
  FROM quarters q
  JOIN known k ON k.structure_id = q.structure_id AND k.unit = q.unit AND k.na_item = q.na_item AND k.nace_r2 IS NOT DISTINCT FROM q.nace_r2 AND k.geo = q.geo AND k.p = q.p
  JOIN quarters b ON b.structure_id = q.structure_id AND b.unit = q.unit AND b.na_item = q.na_item AND b.nace_r2 IS NOT DISTINCT FROM q.nace_r2 AND b.geo = q.geo AND b.p = q.p - 1
  WHERE q.n > 1
)
SELECT structure_id, unit, na_item, nace_r2, geo, count(*) AS quarters, avg(latest - first) AS mean_revision, avg(abs(latest - first)) AS mean_abs_revision,
  count(*) FILTER (WHERE (first > 0 AND latest < 0) OR (first < 0 AND latest > 0)) AS sign_changes
FROM rates WHERE first IS NOT NULL AND latest IS NOT NULL GROUP BY ALL
