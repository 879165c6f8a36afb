"""Structured Streaming jobs that process feed files as they arrive.

No job uses a watermark, because late data must never be dropped. Spark replays the last micro-batch
after a failure, so every write in this package is idempotent.
"""
