"""Readers of the input tables and saved report pages, and the CSV export sink."""
