-- Coverage of every quarterly series: span, quarters present, gaps inside the span and NULL values.
WITH s AS (
  SELECT country, industry, variable, min(quarter) AS fq, max(quarter) AS lq,
    count(DISTINCT CAST(round(quarter * 4) AS INTEGER)) AS quarters,
    count(*) AS rows, count(*) FILTER (WHERE value IS NULL) AS null_values,
    max(CAST(round(quarter * 4) AS INTEGER)) - min(CAST(round(quarter * 4) AS INTEGER)) + 1 AS span
  FROM quarterly_panel GROUP BY ALL
)
SELECT country, industry, variable,
  CAST(floor(fq) AS INTEGER)::VARCHAR || ' Q' || (CAST(round(fq * 4) AS INTEGER) % 4 + 1)::VARCHAR AS first_quarter,
  CAST(floor(lq) AS INTEGER)::VARCHAR || ' Q' || (CAST(round(lq * 4) AS INTEGER) % 4 + 1)::VARCHAR AS last_quarter,
  quarters, span - quarters AS gaps, rows, null_values
FROM s
