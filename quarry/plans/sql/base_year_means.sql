-- Base-year (2020) statistics per quarterly series.
SELECT country, industry, variable, count(*) AS base_rows, count(value) AS base_values, avg(value) AS base_mean
FROM quarterly_panel WHERE quarter >= 2020.0 AND quarter < 2021.0 GROUP BY ALL
