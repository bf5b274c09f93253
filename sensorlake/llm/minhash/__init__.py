"""Near-duplicate detection with MinHash. See :mod:`.dedup` for the entry points."""
