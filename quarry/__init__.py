"""quarry: Spark DataFrame operators and jobs for economic time-series panels.

Statistical releases (SDMX-CSV extracts, bulletin CSV files, workbook cells) are
harmonised into long quarterly and annual panels; the panels are rebased,
turned into growth rates, compared across countries and shaped into report
tables.  Every operator is a lazy ``DataFrame -> DataFrame`` function built from
Spark SQL expressions, so Catalyst plans and distributes the work.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming", "jobs"]
