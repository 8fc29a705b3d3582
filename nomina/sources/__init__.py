"""Readers of the landing store, worksheets and fetched pages, and table access."""
