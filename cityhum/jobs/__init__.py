"""Batch jobs that publish layers and maintain stored tables."""
