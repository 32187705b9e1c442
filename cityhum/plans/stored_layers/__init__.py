"""Queries on GeoJSON layers from other exporters."""
