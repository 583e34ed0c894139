-- Dense year x area panel of GDP per hour worked from the labelled feed, aliases applied.
WITH cells AS (
  SELECT CAST(time_period AS INTEGER) AS year, reference_area AS country, max(obs_value) AS value
  FROM sdmx_labelled_obs WHERE structure_id = 'PDB_GR' GROUP BY ALL
), years AS (SELECT DISTINCT year FROM cells),
areas AS (SELECT DISTINCT country FROM cells),
dense AS (
  SELECT y.year, a.country, c.value
  FROM years y CROSS JOIN areas a LEFT JOIN cells c ON c.year = y.year AND c.country = a.country
), alias AS (SELECT code, min(label) AS label FROM code_lists WHERE list_name = 'area_alias' GROUP BY code)
SELECT d.year, coalesce(al.label, d.country) AS country, d.value, 'GDP per hour worked' AS variable
FROM dense d LEFT JOIN alias al ON al.code = d.country
