"""Readers for paginated JSON APIs, logged responses, record files and CSV files."""
