-- Panel keys held by two or more rows.
SELECT quarter, country, industry, variable, count(*) AS rows, count(DISTINCT value) AS distinct_values,
  min(value) AS min_value, max(value) AS max_value
FROM quarterly_panel GROUP BY quarter, country, industry, variable HAVING count(*) >= 2
