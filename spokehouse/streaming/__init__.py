"""Structured Streaming jobs that incrementally update warehouse tables.

Trips can arrive months late and must not be dropped, so a watermark could never evict operator
state. State lives in the stored tables instead: each micro-batch is aggregated and merged into
them, and results do not depend on arrival order or batch boundaries.
"""
