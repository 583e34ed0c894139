-- Every distinct label of the coded and quarterly labelled SDMX feeds and of the workbook text cells,
-- with its validity as a quarter label and its period.
WITH labels AS (
  SELECT DISTINCT 'sdmx_coded_obs' AS source, time_period AS label FROM sdmx_coded_obs WHERE time_period IS NOT NULL
  UNION
  SELECT DISTINCT 'sdmx_labelled_obs', time_period FROM sdmx_labelled_obs WHERE freq = 'Q' AND time_period IS NOT NULL
  UNION
  SELECT DISTINCT 'sheet_cells', text FROM sheet_cells WHERE text IS NOT NULL
), trimmed AS (
  SELECT source, label, regexp_replace(label, '^\s+|\s+$', '', 'g') AS t FROM labels
), parsed AS (
  SELECT source, label,
    CASE
      WHEN regexp_full_match(t, '\d{4} Q[1-4]') THEN CAST(substr(t, 1, 4) AS INTEGER) * 4 + CAST(substr(t, 7, 1) AS INTEGER) - 1
      WHEN regexp_full_match(t, 'Q[1-4] \d{4}') THEN CAST(substr(t, 4, 4) AS INTEGER) * 4 + CAST(substr(t, 2, 1) AS INTEGER) - 1
      WHEN regexp_full_match(t, '\d{4}-Q[1-4]') THEN CAST(substr(t, 1, 4) AS INTEGER) * 4 + CAST(substr(t, 7, 1) AS INTEGER) - 1
    END AS period
  FROM trimmed
)
SELECT source, label, period IS NOT NULL AS valid, period, period / 4.0 AS quarter FROM parsed
