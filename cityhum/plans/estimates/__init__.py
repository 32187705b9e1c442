"""Approximate aggregates and machine learning models."""
