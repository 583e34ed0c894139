-- Published GDP growth for 2025 Q3 by area, lowest first; Canada and Germany starred as provisional.
WITH rows AS (
  SELECT DISTINCT reference_area, obs_value AS raw_growth
  FROM sdmx_labelled_obs WHERE structure_id = 'QNA_GROWTH' AND time_period = '2025-Q3'
)
SELECT CASE WHEN reference_area IN ('Canada', 'Germany') THEN reference_area || '*' ELSE reference_area END AS country,
  raw_growth,
  round_even(raw_growth * 10, 0) / 10 + 0.0 AS growth,
  CASE WHEN round_even(raw_growth * 10, 0) / 10 < 0 THEN 'Negative' ELSE 'Positive' END AS sign,
  CAST(row_number() OVER (ORDER BY raw_growth NULLS LAST, reference_area COLLATE C) AS INTEGER) AS position
FROM rows
