"""Structured Streaming jobs whose results are independent of arrival order, batching and restarts.

Late data is always accepted, so there are no event-time watermarks. Long-lived state is stored in
tables: each micro-batch reads the affected keys and writes back its changes.
All writes are idempotent, so a micro-batch can be safely replayed after a failure.
"""
