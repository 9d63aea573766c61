"""Catalog tables, directory and archive scans, scanner CSV files."""
