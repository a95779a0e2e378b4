"""Streaming jobs over the site-level workbook."""
