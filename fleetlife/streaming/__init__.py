"""Structured Streaming jobs that incrementally update stored tables.

None of them needs a watermark: late data is never dropped, and results do not depend on arrival order or
micro-batch boundaries. Every write is an upsert, so replaying a batch after a restart is idempotent.
"""
