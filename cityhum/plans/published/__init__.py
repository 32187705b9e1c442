"""Queries whose results are read only from published files."""
