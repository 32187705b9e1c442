"""Streaming jobs replayed over archived tables."""
