"""Geometry, proximity, grids and tiles."""
