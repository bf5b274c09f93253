"""Web archives (WARC 1.1) as tables of record chunks. The entry point is :mod:`.archives`."""
