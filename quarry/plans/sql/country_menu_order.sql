-- Country menu: UK, US, Euro Area, European Union first, then code-point order.
SELECT country, CAST(row_number() OVER (ORDER BY CASE WHEN country IN ('UK', 'US', 'Euro Area', 'European Union') THEN 0 ELSE 1 END, country COLLATE C) AS INTEGER) AS position
FROM (SELECT DISTINCT country FROM quarterly_panel WHERE country IS NOT NULL)
