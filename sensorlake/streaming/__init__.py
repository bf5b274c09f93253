"""Structured Streaming jobs that keep stored tables up to date.

They use the same cleaning rules and metrics as the batch jobs. No event-time watermark is set, so
late events are never dropped and results don't depend on arrival order, batch sizes or restarts.
"""
