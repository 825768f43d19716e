"""Readers and writers: landed tables, CSV in the collector's dialect, HTML result pages, catalog tables."""
