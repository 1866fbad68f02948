"""Streaming jobs that update tables incrementally as trips arrive.

Trips can arrive months late or have timestamps years in the future, so these jobs avoid watermarks,
which would drop valid trips. Instead, state is bounded by calendar periods or persisted in tables.
"""
