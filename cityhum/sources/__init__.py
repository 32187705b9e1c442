"""Readers and writers: input tables, published layers and incrementally maintained tables."""
