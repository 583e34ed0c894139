-- First and last period of each panel; a single-year annual range is widened backwards.
SELECT 'Q' AS freq, CAST(floor(min(quarter)) AS INTEGER)::VARCHAR || ' Q' || (CAST(round(min(quarter) * 4) AS INTEGER) % 4 + 1)::VARCHAR AS start, CAST(floor(max(quarter)) AS INTEGER)::VARCHAR || ' Q' || (CAST(round(max(quarter) * 4) AS INTEGER) % 4 + 1)::VARCHAR AS "end" FROM quarterly_panel
UNION ALL
SELECT 'A', CAST(CASE WHEN min(year) = max(year) THEN min(year) - 1 ELSE min(year) END AS VARCHAR), CAST(max(year) AS VARCHAR)
FROM annual_panel
