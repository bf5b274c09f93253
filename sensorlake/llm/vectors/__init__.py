"""Exact top-k vector similarity search. See :mod:`.index` for the entry point."""
