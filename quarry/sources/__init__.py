"""Readers and writers: stored tables, CSV panels, SDMX extracts, bulletins, workbook cells."""
