"""Noise levels and exposure."""
