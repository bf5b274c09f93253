"""Language identification from text, markup and URLs. The entry point is :mod:`.fusion`."""
