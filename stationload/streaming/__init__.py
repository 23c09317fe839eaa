"""Structured Streaming jobs that incrementally update stored outputs.

Late data must never be dropped, which rules out watermarks, and without a watermark Spark's state
store would grow unbounded. The stored output therefore serves as the state: each micro-batch is
compared with the sections it affects and committed atomically. Batch processing is idempotent.
"""
