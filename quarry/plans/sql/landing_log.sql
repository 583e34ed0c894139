-- Landings of each source, dataset and area, and the latest quarter they reach.
WITH landed AS (
  SELECT 'sdmx' AS source, structure_id AS dataset, geo AS area, last_update AS t,
    CASE WHEN obs_value IS NOT NULL AND NOT isnan(obs_value) AND regexp_full_match(time_period, '\d{4}-Q[1-4]') THEN replace(time_period, '-', ' ') END AS label
  FROM sdmx_coded_obs
  UNION ALL
  -- Data records start with a quarter in either order; notes of these files never do.
  SELECT 'bulletin', figure, area, landed_at, unnest(list_concat([NULL],
    regexp_extract_all(content, '(?m)^"?\s*(\d{4} Q[1-4])\s*"?(,|\r?$)', 1),
    list_transform(regexp_extract_all(content, '(?m)^"?\s*(Q[1-4] \d{4})\s*"?(,|\r?$)', 1), lambda x: right(x, 4) || ' ' || left(x, 2))))
  FROM bulletin_files
  UNION ALL
  SELECT 'workbook', sheet, area, landed_at, CASE WHEN regexp_full_match(trim(text), '\d{4} Q[1-4]') THEN trim(text) END
  FROM sheet_cells LEFT JOIN workbook_landings USING (workbook_id)
), areas AS (
  SELECT source, dataset, area, count(DISTINCT t) AS landings, min(t) AS first_landed, max(t) AS last_landed,
    CAST(left(max(label), 4) AS INT) * 4 + CAST(right(max(label), 1) AS INT) - 1 AS p
  FROM landed GROUP BY ALL
)
SELECT source, dataset, area, landings, first_landed, last_landed, p / 4.0::DOUBLE AS last_quarter,
  max(p) OVER (PARTITION BY source, dataset) - p AS behind
FROM areas
