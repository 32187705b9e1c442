"""Preparing, publishing and exporting map layers."""
