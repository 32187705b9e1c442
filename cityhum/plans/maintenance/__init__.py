"""Merges, upserts and backfills of stored layers."""
