-- OPH, OPW and GVA side by side (total industry, 2020 = 100) for five areas, 2015 Q1 - 2025 Q3.
WITH chosen AS (
  SELECT * FROM quarterly_panel
  WHERE country IN ('UK', 'Germany', 'France', 'Italy', 'Euro Area') AND industry = 'Total'
    AND variable IN ('Gross Value Added', 'Output Per Hour', 'Output Per Worker')
), stats AS (
  SELECT country, industry, variable, count(*) AS n, avg(value) AS m FROM chosen WHERE quarter >= 2020.0 AND quarter < 2021.0 GROUP BY ALL
), rebased AS (
  SELECT c.quarter, c.country, c.variable,
    CASE WHEN s.n IS NULL OR s.m = 0 THEN c.value WHEN s.m IS NULL THEN NULL ELSE c.value * 100 / s.m END AS value
  FROM chosen c LEFT JOIN stats s USING (country, industry, variable)
  WHERE c.quarter >= 2015.0 AND c.quarter <= 2025.5
)
SELECT CAST(floor(quarter) AS INTEGER)::VARCHAR || ' Q' || (CAST(round(quarter * 4) AS INTEGER) % 4 + 1)::VARCHAR AS quarter_label, quarter, country,
  avg(value) FILTER (WHERE variable = 'Output Per Hour') AS oph,
  avg(value) FILTER (WHERE variable = 'Output Per Worker') AS opw,
  avg(value) FILTER (WHERE variable = 'Gross Value Added') AS gva
FROM rebased GROUP BY quarter, country
