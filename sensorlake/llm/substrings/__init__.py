"""Substring deduplication using suffix arrays. The entry point is :mod:`.dedup`."""
