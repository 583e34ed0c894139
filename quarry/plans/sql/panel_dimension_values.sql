-- Distinct values of each dimension of the quarterly panel.
SELECT DISTINCT 'quarter' AS dimension, CAST(floor(quarter) AS INTEGER)::VARCHAR || ' Q' || (CAST(round(quarter * 4) AS INTEGER) % 4 + 1)::VARCHAR AS value FROM quarterly_panel WHERE quarter IS NOT NULL
UNION ALL SELECT DISTINCT 'country', country FROM quarterly_panel WHERE country IS NOT NULL
UNION ALL SELECT DISTINCT 'industry', industry FROM quarterly_panel WHERE industry IS NOT NULL
UNION ALL SELECT DISTINCT 'variable', variable FROM quarterly_panel WHERE variable IS NOT NULL
