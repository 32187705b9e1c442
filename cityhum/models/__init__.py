"""Spark ML models trained on features computed with Spark SQL."""
