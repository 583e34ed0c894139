-- The annual panel, row for row, as read back from its CSV files.
SELECT year, country, value, variable FROM annual_panel
