"""Readers for tables, downloads, boundaries and GIS files."""
