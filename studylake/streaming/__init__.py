"""Structured Streaming jobs. Each takes a streaming DataFrame and returns the started query.

Every job can be stopped at any point and restarted from its checkpoint with exactly-once
semantics. None uses a watermark, so late data is never dropped.
"""
