"""Table maintenance without full rebuilds: daily loads, backfills and repairs."""
