-- One row per quarter, country and industry with the mean of each variable.
SELECT * FROM (
  SELECT quarter, country, industry,
    avg(value) FILTER (WHERE variable = 'Gross Value Added') AS gva,
    avg(value) FILTER (WHERE variable = 'Output Per Hour') AS oph,
    avg(value) FILTER (WHERE variable = 'Output Per Worker') AS opw
  FROM quarterly_panel
  WHERE variable IN ('Gross Value Added', 'Output Per Hour', 'Output Per Worker')
  GROUP BY quarter, country, industry
) WHERE gva IS NOT NULL OR oph IS NOT NULL OR opw IS NOT NULL
