"""Structured Streaming jobs that keep stored layers up to date.

Late-arriving measurements must never be dropped, so there is no watermark that would let a state store
evict keys. Each job therefore keeps its state in a partitioned table: a micro-batch is reduced to
partial aggregates, which are stored as a delta and merged with earlier deltas on read.
"""
